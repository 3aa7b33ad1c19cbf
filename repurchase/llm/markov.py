"""Character Markov models of random strings and of ordinary identifiers, trained and applied with SQL functions."""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase.llm.expressions import bind, constant_array

# The characters of keys and identifiers, by class.
_CLASSES = (string.digits, string.ascii_uppercase, string.ascii_lowercase, "+/", "_-")
_CHAR_TO_CLASS = {character: members for members in _CLASSES for character in members}
_ALPHABET = "".join(_CLASSES)
_BIGRAMS = [first + second for first in _ALPHABET for second in _ALPHABET]
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of characters, the log of how much likelier the second follows the first in a random string."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Count the transitions in rows of (sample, is_random). Nulls and characters outside the alphabet are skipped.

        Unless there are samples of both kinds, every ratio is 0 and nothing looks random.
        """
        runs = F.regexp_extract_all("sample", F.lit(f"{TOKEN_CHARACTER}{{2,}}"), 0)
        transitions = (
            samples.filter(F.col("is_random").isNotNull())
            .select("is_random", F.explode(runs).alias("run"))
            .select(
                "is_random",
                F.explode(F.regexp_extract_all("run", F.lit("(?=(..))"), 1)).alias(
                    "pair"
                ),
            )
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, pair, count in (
            transitions.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][pair] = count
        if not all(counts.values()):
            return cls((0.0,) * len(_BIGRAMS))
        random = _estimate_probabilities(counts[True])
        ordinary = _estimate_probabilities(counts[False])
        return cls(tuple(math.log(random[pair] / ordinary[pair]) for pair in _BIGRAMS))

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Of a non-empty string of `TOKEN_CHARACTER`s, in nats. Above 0 it looks more random than ordinary."""
        table = constant_array(self.log_ratios, "double")
        numbers = F.transform(
            F.split(token, ""),
            lambda character: F.position(character, F.lit(_ALPHABET)) - 1,
        )

        def total(codes: Column) -> Column:
            steps = F.size(codes) - 1
            pairs = F.zip_with(
                F.slice(codes, 1, steps),
                F.slice(codes, 2, steps),
                lambda a, b: a * len(_ALPHABET) + b,
            )
            return F.aggregate(
                pairs, F.lit(0.0), lambda so_far, pair: so_far + table[pair]
            )

        return bind(numbers, total)


def _estimate_probabilities(counts: Counter) -> dict[str, float]:
    """Half of each probability comes from the characters' classes, so words of unseen languages stay ordinary."""
    after_character = Counter()
    after_class = Counter()
    between_classes = Counter()
    for (first, second), count in counts.items():
        after_character[first] += count
        after_class[_CHAR_TO_CLASS[first]] += count
        between_classes[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count

    def probability(first: str, second: str) -> float:
        source = _CHAR_TO_CLASS[first]
        target = _CHAR_TO_CLASS[second]
        by_class = (
            (between_classes[source, target] + 1)
            / (after_class[source] + len(_CLASSES))
            / len(target)
        )
        by_character = (counts[first + second] + by_class) / (
            after_character[first] + 1
        )
        # A little of the uniform distribution keeps any one transition from deciding alone.
        return 0.49 * by_character + 0.49 * by_class + 0.02 / len(_ALPHABET)

    return {pair: probability(*pair) for pair in _BIGRAMS}
