"""Common stop words for the languages supported by the filters."""

ENGLISH = (
    "a and are as at be by for from in is it not of on or that the this to was with"
)
FRENCH = "au avec dans de des du en est et la le les par pas pour que qui sur un une"
GERMAN = (
    "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu"
)
SPANISH = "al con de del el en es la las lo los no para por que se su un una y"

STOP_WORDS = frozenset(f"{ENGLISH} {FRENCH} {GERMAN} {SPANISH}".split())
