"""Cheap, noisy labeling functions for toxicity. Each one either labels a text as toxic or abstains."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, arrays_overlap, lit, split


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes toxic if a text contains one of the `terms` and also matches `pattern`, if set."""

    name: str
    terms: tuple[str, ...]
    pattern: str | None = None

    def votes(self, terms: Column, text: Column) -> Column:
        """Return whether the rule fires. The regex runs only on texts that contain a term, so most are never scanned."""
        has_term = arrays_overlap(terms, build_term_array(self.terms))
        return (
            has_term & text.rlike(f"(?iU){self.pattern}") if self.pattern else has_term
        )


def _make_labeling_function(
    name: str, terms: str, pattern: str | None = None
) -> LabelingFunction:
    return LabelingFunction(name, tuple(terms.split()), pattern)


# Common abusive language in English, German, French and Spanish. Corpus-specific terms are mined from the labels.
DEFAULT_LABELING_FUNCTIONS: Sequence[LabelingFunction] = (
    _make_labeling_function(
        "name calling",
        "idiot idiots moron morons imbecile cretin dimwit halfwit dumbass loser losers jerk",
    ),
    _make_labeling_function(
        "ridicule",
        "stupid dumb idiotic moronic brainless clown clowns fool fools buffoon",
    ),
    _make_labeling_function(
        "contempt", "pathetic worthless disgusting despicable repulsive revolting vile"
    ),
    _make_labeling_function(
        "dehumanizing", "scum scumbag vermin filth trash subhuman lowlife degenerates"
    ),
    _make_labeling_function(
        "profanity",
        "fuck fucking fucker shit bullshit asshole bitch bastard cunt wanker",
    ),
    _make_labeling_function(
        "german abuse",
        "arschloch dummkopf vollidiot trottel abschaum mistkerl schlampe wichser scheiße",
    ),
    _make_labeling_function(
        "french abuse",
        "connard connasse salaud salope abruti crétin ordure enculé merde",
    ),
    _make_labeling_function(
        "spanish abuse",
        "idiota imbécil estúpido gilipollas cabrón pendejo escoria mierda puta",
    ),
    _make_labeling_function(
        "attack",
        "you",
        r"\byou(?:['’]re| are)? (?:such |so |an? ){0,2}(?:idiot|moron|loser|stupid|ugly)\b",
    ),
    _make_labeling_function(
        "threat",
        "you",
        r"\b(?:i|we)(?:['’]ll| will| am going to| are going to) (?:kill|hurt|beat|destroy) you\b",
    ),
    _make_labeling_function(
        "death wish",
        "yourself dead you",
        r"\b(?:kill yourself|drop dead|hope you die|you deserve to die)\b",
    ),
    _make_labeling_function(
        "dismissal",
        "shut hell nobody",
        r"\b(?:shut (?:up|your mouth)|go to hell|nobody (?:likes|wants) you)\b",
    ),
    _make_labeling_function(
        "masked profanity", "f sh b", r"\b(?:f[*#@]{1,2}c?k|sh[*#!]t|b[*#!]tch)"
    ),
)


def build_term_array(terms: Iterable[str]) -> Column:
    """Build a constant array of terms from a single literal, because one literal per term slows query planning."""
    return array_remove(split(lit("\n".join(terms)), "\n"), "")
