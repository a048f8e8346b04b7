"""Business rules and model settings shared by all jobs."""

from dataclasses import dataclass

# Model features, in feature vector order.
CONTINUOUS_FEATURES = (
    "distance_km",
    "shipment_weight_kg",
    "avg_traffic_index",
    "weather_severity_score",
    "historical_delay_rate",
    "avg_delay_days",
)
FEATURES = (*CONTINUOUS_FEATURES, "is_weekend", "is_peak_season")
LABEL = "is_late"
SCORE = "delay_risk_score"

# Defaults for missing lookup values.
LOOKUP_DEFAULTS = {
    "avg_traffic_index": 0.5,
    "weather_severity_score": 0.3,
    "historical_delay_rate": 0.2,
    "avg_delay_days": 1.0,
}

# Traffic index range (no traffic to heaviest traffic) and the known weather types.
TRAFFIC_RANGE = (0.2, 1.0)
WEATHER_TYPES = ("Clear", "Fog", "Rain", "Storm")

# Spark dayofweek values for Sunday and Saturday, and the peak season months.
WEEKEND_DAYS = (1, 7)
PEAK_MONTHS = (10, 11, 12)

# Lower score bounds of the risk categories, and the action for each, lowest risk first.
MEDIUM_RISK_THRESHOLD = 0.30
HIGH_RISK_THRESHOLD = 0.70
ACTIONS = {
    "Low": "No action required",
    "Medium": "Monitor shipment closely",
    "High": "Reroute shipment / Alert operations",
}

TRAIN_PERCENT = 80
SEED = 42


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Spark stores twelve bytes per example during training. All labelled rows are used unless
    ``max_examples`` is set, in which case roughly that many are sampled by a hash of their IDs.
    """

    trees: int = 100
    max_depth: int = 8
    features_per_split: str = "sqrt"
    seed: int = SEED
    max_examples: int | None = None


FOREST = ForestSettings()
