"""Secret detection and masking with built-in SQL functions, using regex patterns and a Markov randomness model.

Scanning and masking are row-level operations, so texts are never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase.llm.columns import other_columns
from repurchase.llm.expressions import bind, running_totals
from repurchase.llm.markov import TOKEN_CHARACTER, RandomnessModel
from repurchase.llm.sampling import bounded_sample

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Patterns for a value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_STRING_PATTERN = "[0-9a-f]{24,}"
_MIN_VALUE_LENGTH = 6


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_ratio: float = 8.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column of (start, kind, end) spans, sorted by start and then by `KINDS` order.

    Offsets are in code points and ends are exclusive. An assignment's span covers only its value, which is the part
    to mask. With `whole_matches` it starts at the name instead. A token of at least `min_length` characters that
    contains a letter is "random" if its log-likelihood ratio exceeds `min_ratio`, unless a pattern already matched it.
    Spans of different kinds may overlap. A null text has no secrets. Rows are processed independently, so duplicate
    rows, nulls in other columns and empty DataFrames pass through.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def get_assignment_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return F.when(
            length >= _MIN_VALUE_LENGTH, F.length(match) if whole_matches else length
        )

    def get_random_token_length(token: Column) -> Column:
        return F.when(
            token.rlike("[A-Za-z]") & (model.log_likelihood_ratio(token) > min_ratio),
            F.length(token),
        )

    spans = F.concat(
        _find_spans(text, "assign", _ASSIGNMENT_PATTERN, get_assignment_length),
        _find_spans(text, "access", _ACCESS_KEY_PATTERN, F.length),
        _find_spans(text, "hex", _HEX_STRING_PATTERN, F.length),
        _find_spans(
            text,
            "random",
            f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{{min_length},}}",
            get_random_token_length,
        ),
    )
    sorted_spans = bind(F.array_sort(spans), _drop_nested_spans)
    secrets = F.transform(
        sorted_spans, lambda span: span.withField("kind", F.lit(list(KINDS))[span.kind])
    )
    # Wrapping the scan in explode() evaluates it once per row, however many filters and columns reference the result.
    return docs.select(
        *other_columns(docs, ["secrets"]), F.explode(F.array(secrets)).alias("secrets")
    )


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of adjacent or overlapping secrets with a single mask. Text without secrets is unchanged."""

    def split_on_secrets(characters: Column) -> Column:
        def get_text_after_run(index: Column, bounds: Column) -> Column:
            end = bounds.ends[index]
            next_start = F.get(bounds.starts, index + 1)
            length = F.coalesce(next_start, F.size(characters)) - end
            return F.when(
                next_start.isNull() | (length > 0),
                F.array_join(F.slice(characters, end + 1, length), ""),
            )

        def get_unmasked_parts(bounds: Column) -> Column:
            prefix = F.array_join(F.slice(characters, 1, bounds.starts[0]), "")
            return F.array_prepend(
                F.transform(
                    bounds.ends, lambda _, index: get_text_after_run(index, bounds)
                ),
                prefix,
            )

        # With starts and ends sorted independently, unmasked text lies exactly between end n and start n + 1.
        return bind(
            F.struct(
                secrets.start.alias("starts"), F.array_sort(secrets.end).alias("ends")
            ),
            get_unmasked_parts,
        )

    return F.when(
        F.size(secrets) > 0,
        F.array_join(bind(F.split(text, ""), split_on_secrets), mask),
    ).otherwise(text)


def build_labelled_samples(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Build (sample, is_random) training rows for `RandomnessModel.fit` from up to `max_documents` unlabelled texts.

    Positive examples are keys matched by the patterns, plus digests in common key encodings. Negative examples are
    words and short phrases formatted in common identifier styles.
    """
    texts = docs.select("doc_id", "text").dropna(subset="text")
    texts = bounded_sample(texts, F.struct("doc_id", "text"), max_documents)
    texts = texts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    digest = F.sha2(F.concat_ws(":", "doc_id", "text"), 384)
    encoded = F.base64(F.unhex(digest))
    matches = F.regexp_extract_all(
        "text", F.lit(f"{_ACCESS_KEY_PATTERN}|{_HEX_STRING_PATTERN}"), 0
    )
    url_safe = F.translate(F.reverse(encoded), "+/", "-_")
    synthetic = F.array(
        digest.substr(1, 32), encoded, url_safe, F.upper(encoded.substr(1, 20))
    )
    positive_df = texts.select(
        F.explode(F.concat(matches, synthetic)).alias("sample"),
        F.lit(True).alias("is_random"),
    )

    phrases = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z]+(?: [a-z]+){0,2}"), 0)
    )
    phrase = F.col("phrase")
    camel = F.replace(F.initcap(phrase), F.lit(" "))
    snake = F.translate(phrase, " ", "_")
    numbered = F.concat(snake, F.lit("_"), (F.crc32(phrase) % 3000).cast("string"))
    kebab = F.translate(phrase, " ", "-")
    path = F.translate(phrase, " ", "/")
    styles = [
        phrase,
        phrase,
        camel,
        camel,
        snake,
        numbered,
        F.upper(snake),
        kebab,
        path,
    ]
    styled = F.array(*styles)[F.pmod(F.hash(phrase), F.lit(len(styles)))]
    negative_df = texts.select(F.explode(phrases).alias("phrase")).select(
        styled, F.lit(False)
    )
    return positive_df.union(negative_df)


def _find_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return (start, kind, end) for the last `secret_length` characters of each match, skipping null lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + match.length)
        )
        spans = F.filter(
            F.zip_with(matches, ends, build_span), lambda span: span.start.isNotNull()
        )
        return F.when(
            F.exists(matches, lambda match: match.secret.isNotNull()), spans
        ).otherwise(F.array())

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - match.secret).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
        )

    def get_match_lengths(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), secret_length(match).alias("secret")
        )

    return bind(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), get_match_lengths),
        locate_matches,
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop each "random" span that is contained in the immediately preceding span."""

    def should_keep(span: Column, index: Column) -> Column:
        return (span.kind != KINDS.index("random")) | (
            span.end > F.coalesce(F.get(spans, index - 1).end, F.lit(0))
        )

    return F.filter(spans, should_keep)
