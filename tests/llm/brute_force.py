"""Brute-force reference implementations of the corpus operators, for small in-memory inputs."""

import os
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cache
from itertools import combinations
from math import log, log10

from tokenizers import Tokenizer

from duewatch.llm.language_model import SuffixTreeConfig
from duewatch.llm.suffix_tree import PRIOR_WEIGHT
from tests.llm.corpus import Row


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def windows(items: Sequence, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(
    text: str | None, eos_id: int, name: str = "word_bpe_49k.json"
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = windows(words, 5)
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def removed_lines(
    rows: Sequence[Row], min_lines: int, min_words: int = 8
) -> dict[int, list[int]]:
    first_end, removed_by_doc = {}, {}
    for doc_id, text in sorted(rows):
        lines = [line.strip(" \t\v\f\r") for line in (text or "").split("\n")]
        non_blank = [i for i, line in enumerate(lines) if line]
        short_runs = [
            run
            for width in range(1, min_lines)
            for run in windows(non_blank, width)
            if width == len(non_blank)
            or sum(len(split_words(lines[i])) for i in run) >= min_words
        ]
        removed_indices = set()
        for run in [*windows(non_blank, min_lines), *short_runs]:
            content = tuple(lines[i] for i in run)
            if first_end.setdefault(content, (doc_id, run[-1])) < (doc_id, run[0]):
                removed_indices.update(range(run[0], run[-1] + 1))
        removed_by_doc[doc_id] = sorted(removed_indices)
    return removed_by_doc


def cut_substrings(
    rows: Sequence[Row], min_length: int
) -> dict[int, tuple[bytes, list[tuple]]]:
    """Return each document's retained bytes and removed spans after substring deduplication."""
    seen_windows, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        doc_windows = [
            data[i : i + min_length] for i in range(len(data) - min_length + 1)
        ]
        mask = bytearray(len(data))
        for i, window in enumerate(doc_windows):
            if window in seen_windows:
                mask[i : i + min_length] = b"x" * min_length
        seen_windows.update(doc_windows)
        retained = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        results[doc_id] = retained, [match.span() for match in re.finditer(b"x+", mask)]
    return results


def connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def near_duplicates(
    rows: Sequence[Row], shingle_size: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component ID at a Jaccard threshold of 0.8."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_lowercase_words(text)
        shingle_sets[doc_id] = (
            set(windows(words, min(shingle_size, len(words)))) if words else set()
        )
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    component_ids = connected_components(list(shingle_sets), edges)
    return {
        doc_id: (len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }


def leaks(text: str | None, benchmark_items: Sequence[Row]) -> tuple[list[int], int]:
    """Return the IDs of the benchmark items a text overlaps, and its contaminated word count."""
    words = re.findall(r"\w+", (text or "").lower())
    matched_ids, matched_positions = set(), set()
    for item_id, item_text in benchmark_items:
        item_words = re.findall(r"\w+", (item_text or "").lower())
        width = min(len(item_words), 13)
        for item_ngram in windows(item_words, width) if width else ():
            for i, ngram in enumerate(windows(words, width)):
                if sum(map(str.__ne__, ngram, item_ngram)) <= (2 if width == 13 else 0):
                    matched_ids.add(item_id)
                    matched_positions.update(range(i, i + width))
    return sorted(matched_ids), len(matched_positions)


class SuffixTree:
    """Reference language model using dicts of word tuples; "" marks a document boundary."""

    def __init__(self, texts: Sequence[str | None], config: SuffixTreeConfig) -> None:
        self.growth = config
        self.counts = Counter(
            ngram for text in texts for ngrams in self._grams(text) for ngram in ngrams
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.n_words = len(unigram_counts)
        self.followers = defaultdict(set)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= config.min_count:
                self.followers[ngram[:-1]].add(ngram[-1])
        self.probability, self._rest = cache(self.probability), cache(self._rest)
        divergent = [context for context in self.followers if self._diverges(context)]
        self.retained = {
            context[i:] for context in divergent for i in range(len(context))
        }

    def _grams(self, text: str | None) -> list[list[tuple]]:
        """Return the n-grams ending at each token, longest first."""
        tokens = ["", *split_lowercase_words(text), ""]
        return [
            [
                tuple(tokens[i : end + 1])
                for i in range(max(end - self.growth.depth, 0), end + 1)
            ]
            for end in range(1, len(tokens))
        ]

    def probability(self, context: tuple, word: str) -> float:
        count = self.counts[(*context, word)]
        if not context:
            return (count + 0.1) / (self.n_tokens + 0.1 * (self.n_words + 1))
        backoff_prob = self.probability(context[1:], word)
        if word in self.followers[context]:
            return (count + PRIOR_WEIGHT * backoff_prob) / (
                self.counts[context] + PRIOR_WEIGHT
            )
        return (
            backoff_prob
            * self._rest(context, context)
            / self._rest(context[1:], context)
        )

    def _rest(self, context: tuple, without_followers_of: tuple) -> float:
        return 1 - sum(
            self.probability(context, w) for w in self.followers[without_followers_of]
        )

    def _diverges(self, context: tuple) -> bool:
        next_words = self.followers[context]
        probs = [
            [self.probability(c, w) for c in (context, context[1:])] for w in next_words
        ]
        probs.append([self._rest(c, context) for c in (context, context[1:])])
        divergence = self.counts[context] * sum(p * log(p / q) for p, q in probs)
        return divergence > self.growth.penalty * log(self.n_tokens) * len(next_words)

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return total and in-vocabulary token counts, then unigram and tree log10 likelihoods."""
        ngrams_by_token = self._grams(text)
        longest = [
            next((g for g in ngrams if g[:-1] in self.retained), ngrams[-1])
            for ngrams in ngrams_by_token
        ]
        return (
            len(longest),
            sum(ngram[-1:] in self.counts for ngram in longest),
            sum(log10(self.probability((), ngram[-1])) for ngram in longest),
            sum(log10(self.probability(ngram[:-1], ngram[-1])) for ngram in longest),
        )
