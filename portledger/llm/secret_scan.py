"""Credential detection by pattern matching and randomness testing, using only built-in DataFrame functions.

Regex patterns find secrets with a known format. Every other long token is a candidate secret unless the randomness
tests reject it as non-random. With so many tests, some real keys would be rejected by chance, so the p-value cutoff
is set by the Benjamini-Hochberg (1995) procedure. It runs over the whole corpus, separately for each encoding and
length bucket: long tokens give far stronger evidence than short ones, and would otherwise determine their cutoff.

Only the candidates' p-values are shuffled, never the texts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    create_map,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from portledger.llm import randomness
from portledger.llm.corpus import make_struct, prefix_scan, bind_once
from portledger.llm.spans import merged
from portledger.operators.ordered import build_ordered_groups
from portledger.workspace import materialize, staging_scope, with_staging


class SecretPattern(NamedTuple):
    """A `regex` whose capture `group` is a secret if at least `min_length` long. The group must end the match."""

    regex: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)

_BANDS_PER_DOUBLING = 2


@dataclass(frozen=True)
class SecretScanConfig:
    """Settings for the randomness tests, which apply to tokens of at least `min_length` characters.

    `false_discovery_rate` approximately bounds the fraction of distinct rejected tokens that are actually random.
    """

    min_length: int = 20
    false_discovery_rate: float = 0.01

    def __post_init__(self):
        if self.min_length < 8 or not 0 < self.false_discovery_rate < 1:
            raise ValueError(
                "Tokens need at least eight characters to be tested, and the rate lies between 0 and 1."
            )


@with_staging
def find_secrets(
    docs: DataFrame,
    scan: SecretScanConfig = SecretScanConfig(),
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of (`kind`, `start`, `stop`) sorted by start and then kind.

    Positions are zero-based code point offsets, and `stop` is exclusive. Each of the `PATTERNS` is matched left to
    right without overlapping itself. A span covers only the secret or, with `whole_matches`, the full match, such as
    an assignment including its name. A `random` span is added unless another span contains it.

    Null and empty texts have no secrets, and long texts are scanned in full. Duplicate rows and rows with a null
    `doc_id` each get their own result. Other columns are ignored, and empty input gives empty output.
    """
    text = coalesce("text", lit(""))
    matches = _match_patterns(text, whole_matches).alias("matched")
    candidates = _score_candidate_tokens(text, scan).alias("suspects")
    scanned_df = materialize(docs.select("doc_id", matches, candidates))
    secrets = _merge_findings(
        col("matched"),
        col("suspects"),
        compute_fdr_cutoffs(scanned_df.select(inline("suspects")), scan),
    )
    return scanned_df.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    scan: SecretScanConfig = SecretScanConfig(),
    placeholder: str = "<secret>",
) -> DataFrame:
    """Replace the spans of `text` that `find_secrets` reports with `placeholder`, leaving everything else unchanged."""
    text = col("text")
    cutoffs = compute_fdr_cutoffs(
        docs.select(inline(_score_candidate_tokens(text, scan))), scan
    )

    def redact_spans(spans: Column) -> Column:
        def extract_gaps(characters: Column) -> Column:
            starts = array_prepend(spans["stop"], 0)
            stops = array_append(spans["start"], size(characters))
            return zip_with(
                starts,
                stops,
                lambda start, stop: array_join(
                    F.slice(characters, start + 1, stop - start), ""
                ),
            )

        return when(
            size(spans) > 0,
            array_join(bind_once(split(text, ""), extract_gaps), placeholder),
        ).otherwise(text)

    secret_spans = bind_once(
        _merge_findings(
            _match_patterns(text), _score_candidate_tokens(text, scan), cutoffs
        ),
        merged,
    )
    return docs.withColumn("text", bind_once(secret_spans, redact_spans))


def compute_fdr_cutoffs(
    candidates_df: DataFrame, scan: SecretScanConfig
) -> dict[str, float]:
    """Return the largest `p` rejected as non-random in each `family`, counting each distinct `token` once.

    The collected result is small because there are only nine encodings and fewer than 64 length buckets.
    """
    with staging_scope(candidates_df.sparkSession):
        token_counts_df = materialize(
            candidates_df.groupBy("family", "p").agg(
                count_distinct("token").alias("tokens")
            )
        )
        ranked_df = (
            build_ordered_groups(token_counts_df, ["family"], ["p"])
            .running_sum("rank", col("tokens"))
            .result()
        )
        family_sizes_df = broadcast(
            token_counts_df.groupBy("family").agg(F.sum("tokens").alias("tests"))
        )
        is_significant = (
            col("p") * col("tests") <= col("rank") * scan.false_discovery_rate
        )
        return dict(
            ranked_df.join(family_sizes_df, "family")
            .where(is_significant)
            .groupBy("family")
            .agg(F.max("p"))
            .collect()
        )


def _locate_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return the `start`, `stop` and `value` of each secret, using cumulative match and gap lengths as offsets."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        stops = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        values = (
            regexp_extract_all(text, lit(pattern.regex), pattern.group)
            if pattern.group
            else matches
        )
        spans = zip_with(
            stops,
            values,
            lambda stop, value: make_struct(
                start=stop - length(value), stop=stop, value=value
            ),
        )
        if whole_matches:
            spans = zip_with(
                spans,
                matches,
                lambda span, match: span.withField(
                    "start", span["stop"] - length(match)
                ),
            )
        return when(size(matches) > 0, spans).otherwise(array())

    match_spans = bind_once(
        regexp_extract_all(text, lit(pattern.regex), 0), build_spans
    )
    return F.filter(
        match_spans, lambda span: length(span["value"]) >= pattern.min_length
    )


def _match_patterns(text: Column, whole_matches: bool = False) -> Column:
    return concat(
        *[
            _tag_with_kind(_locate_matches(text, pattern, whole_matches), kind)
            for kind, pattern in PATTERNS.items()
        ]
    )


def _score_candidate_tokens(text: Column, scan: SecretScanConfig) -> Column:
    """Return long tokens with their p-values. Parts between separators are also tested, as keys may have a prefix."""

    def score_token(span: Column) -> Column:
        token = span["value"]
        length_bucket = floor(log2(length(token) + 0.5) * _BANDS_PER_DOUBLING)

        def score_with_encoding(encoding: Column) -> Column:
            family = concat_ws(" ", encoding, length_bucket)
            p_value = randomness.combine_p_values(
                randomness.run_randomness_tests(token, encoding)
            )
            candidate = make_struct(
                start=span["start"],
                stop=span["stop"],
                token=xxhash64(token),
                family=family,
                p=p_value,
            )
            return when(encoding.isNotNull(), candidate)

        return bind_once(randomness.detect_encoding(token), score_with_encoding)

    def add_subtokens(full_tokens: Column) -> Column:
        compound_tokens = F.filter(
            full_tokens, lambda span: span["value"].rlike("[+/_-]")
        )
        alphanumeric_tokens = _locate_matches(
            text, SecretPattern(f"[A-Za-z0-9]{{{scan.min_length},}}")
        )
        return when(
            size(full_tokens) > 0, concat(compound_tokens, alphanumeric_tokens)
        ).otherwise(full_tokens)

    tokens = bind_once(
        _locate_matches(text, SecretPattern(f"[A-Za-z0-9+/_-]{{{scan.min_length},}}")),
        add_subtokens,
    )
    return F.filter(
        transform(tokens, score_token), lambda candidate: candidate.isNotNull()
    )


def _merge_findings(
    matches: Column, candidates: Column, cutoffs: Mapping[str, float]
) -> Column:
    def drop_nested_random_spans(spans: Column) -> Column:
        def filter_spans(max_stops: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                return (
                    (span["kind"] != SECRET_KINDS.index(RANDOM_KIND))
                    | (index == 0)
                    | (span["stop"] > get(max_stops, index - 1))
                )

            return F.filter(spans, should_keep)

        return bind_once(prefix_scan(spans["stop"], greatest), filter_spans)

    def resolve_kind_name(span: Column) -> Column:
        return make_struct(
            kind=lit(list(SECRET_KINDS))[span["kind"]],
            start=span["start"],
            stop=span["stop"],
        )

    cutoff_by_family = create_map(
        *[lit(value) for entry in cutoffs.items() for value in entry]
    ).cast("map<string,double>")
    random_tokens = F.filter(
        candidates,
        lambda candidate: candidate["p"]
        > coalesce(cutoff_by_family[candidate["family"]], lit(-1)),
    )
    return transform(
        bind_once(
            sort_array(concat(matches, _tag_with_kind(random_tokens, RANDOM_KIND))),
            drop_nested_random_spans,
        ),
        resolve_kind_name,
    )


def _tag_with_kind(spans: Column, kind: str) -> Column:
    """Tag spans with `kind`, as structs that sort by start, then kind, then descending length."""
    kind_index = lit(SECRET_KINDS.index(kind))
    return transform(
        spans,
        lambda span: make_struct(
            start=span["start"], kind=kind_index, back=-span["stop"], stop=span["stop"]
        ),
    )
