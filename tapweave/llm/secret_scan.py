"""Detect and redact secrets using only Spark SQL functions.

Three regexes match secrets of known formats. In addition, every long token is reported as a secret
of kind `random` unless statistical tests reject its randomness. Rejection thresholds are computed
over the whole corpus, with the false discovery rate controlled per encoding and length.

Texts are scanned twice and never shuffled. A null text has no secrets. Every input row produces one
output row, including duplicates and rows with a null id, and texts may be of any length.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.llm.expressions import let, find_match_spans, running_maxima
from tapweave.llm.randomness import infer_encoding, randomness_p_value
from tapweave.llm.tables import sanitize_text

# Patterns for credential assignments, cloud access key ids and long hexadecimal keys.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = "[0123456789abcdef]{32,}"
MIN_ASSIGNED_VALUE_LENGTH = 8

MIN_TOKEN_LENGTH = 16
# Java matches explicitly listed characters with a lookup table, several times faster than ranges.
TOKEN, *TOKEN_PARTS = (
    f"[{string.ascii_letters}{string.digits}{symbols}]{{{MIN_TOKEN_LENGTH},}}={{0,2}}"
    for symbols in ("+/_-", "+/", "_-", "")
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# P-values are binned on a log scale down to 1e-20. The `grade` column holds the bin index.
BINS_PER_DECADE = 20
MAX_BIN = 400

UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.02, with_names: bool = False
) -> DataFrame:
    """Return each `doc_id` with its `secrets`, an array of (`kind`, `start`, `end`) structs.

    Offsets are zero-based in code points, and `end` is exclusive. Spans are sorted by start, then
    in `KINDS` order; spans of different kinds may overlap. Other columns are ignored.

    An assignment's span covers its value, or the full match including the name if `with_names`.
    """
    return docs.select(
        "doc_id",
        _secret_spans_column(docs, false_discovery_rate, with_names).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame, mark: str = "[SECRET]", false_discovery_rate: float = 0.02
) -> DataFrame:
    """Replace each contiguous run of secrets in `text` with `mark`, leaving all else unchanged."""

    def redact(secrets: Column) -> Column:
        segments = _text_outside_spans(sanitize_text(), secrets)
        return F.when(F.size(secrets) > 0, F.array_join(segments, mark)).otherwise(
            F.col("text")
        )

    return docs.withColumn(
        "text", let(_secret_spans_column(docs, false_discovery_rate), redact)
    )


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum `grade` at which a token is non-random, per encoding and length bucket.

    Applies the Benjamini-Hochberg procedure to a histogram of all token p-values, where a discovery
    is a token classified as non-random. The rate applies to the shortest tokens and halves as length
    doubles, because the tests gain power with length and missing a long key is more costly.
    """
    tokens = docs.select(F.inline_outer(_score_tokens(sanitize_text()))).dropna(
        subset="stratum"
    )
    histogram = tokens.groupBy("stratum", "doublings", "grade").count()
    window = Window.partitionBy("stratum")
    rank = F.sum("count").over(window.orderBy(F.desc("grade")))
    critical_value = (
        false_discovery_rate
        / 2 ** F.col("doublings")
        * rank
        / F.sum("count").over(window)
    )
    tested_df = histogram.withColumn(
        "passes", 10 ** (-F.col("grade") / BINS_PER_DECADE) <= critical_value
    )
    return dict(
        tested_df.where("passes").groupBy("stratum").agg(F.min("grade")).collect()
    )


def _secret_spans_column(
    docs: DataFrame, false_discovery_rate: float, with_names: bool = False
) -> Column:
    """Compute thresholds over `docs` and return an expression for the secret spans in `text`."""
    thresholds = compute_fdr_thresholds(docs, false_discovery_rate)
    threshold_map = F.create_map(
        *(F.lit(x) for entry in thresholds.items() for x in entry)
    )
    return let(
        sanitize_text(),
        lambda text: _find_secret_spans(
            text, threshold_map.cast("map<string, int>"), with_names
        ),
    )


def _find_secret_spans(text: Column, thresholds: Column, with_names: bool) -> Column:
    def is_random(token: Column) -> Column:
        threshold = F.try_element_at(thresholds, token["stratum"])
        return threshold.isNull() | (token["grade"] < threshold)

    has_assignment_op = text.contains("=") | text.contains(":")
    spans = F.concat(
        _as_spans(
            "assign",
            _with_prefilter(has_assignment_op, _find_assignments(text, with_names)),
        ),
        _as_spans(
            "access",
            _with_prefilter(
                text.contains("AKIA"), find_match_spans(text, ACCESS_KEY_PATTERN)
            ),
        ),
        _as_spans("hex", find_match_spans(text, HEX_KEY_PATTERN)),
        _as_spans(
            "random",
            _merge_overlapping_matches(F.filter(_score_tokens(text), is_random)),
        ),
    )
    return F.sort_array(spans)["span"]


def _with_prefilter(may_match: Column, matches: Column) -> Column:
    """Skip the regex search for `matches` when a cheap substring check rules out any match."""
    return F.when(may_match, matches).otherwise(F.array())


def _as_spans(kind: str, matches: Column) -> Column:
    """Convert each match to a struct of sort keys followed by its `span`."""

    def to_sortable_span(match: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        span = F.struct(F.lit(kind).alias("kind"), start, end)
        return F.struct(
            start, F.lit(KINDS.index(kind)).alias("order"), span.alias("span")
        )

    return F.transform(matches, to_sortable_span)


def _find_assignments(text: Column, with_names: bool) -> Column:
    """Find assignments with long enough values. Rejected matches still consume their characters."""

    def value_length(match: Column) -> Column:
        return F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))

    def trim_to_value(match: Column) -> Column:
        return match.withField("start", match["end"] - value_length(match))

    matches = find_match_spans(text, ASSIGNMENT_PATTERN)
    valid_matches = F.filter(
        matches, lambda match: value_length(match) >= MIN_ASSIGNED_VALUE_LENGTH
    )
    return valid_matches if with_names else F.transform(valid_matches, trim_to_value)


def _merge_overlapping_matches(matches: Column) -> Column:
    """Merge overlapping `matches`, which must be sorted by start, into (`start`, `end`) spans."""

    def build_spans(starts: Column, ends: Column) -> Column:
        return F.zip_with(
            F.filter(starts, lambda start, i: (i == 0) | (start >= F.get(ends, i - 1))),
            F.filter(ends, lambda end, i: end <= F.coalesce(F.get(starts, i + 1), end)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def merge(spans: Column) -> Column:
        return let(
            running_maxima(spans["end"]), lambda ends: build_spans(spans["start"], ends)
        )

    return let(matches, merge)


def _extract_candidate_tokens(text: Column) -> Column:
    """Extract long runs of encoding characters, splitting any that fit no single encoding.

    In such a run, `_ -` may be delimiters and `+ /` part of a key, or vice versa, or all four may
    be delimiters. Every sufficiently long part under each interpretation is a candidate token.
    """

    def split_run(run: Column) -> Column:
        def to_absolute_span(part: Column) -> Column:
            start = run["start"] + part["start"]
            end = run["start"] + part["end"]
            return F.struct(
                start.alias("start"), end.alias("end"), part["value"].alias("value")
            )

        value = run["value"]
        matches = F.concat(
            *(find_match_spans(value, pattern) for pattern in TOKEN_PARTS)
        )
        distinct = let(
            F.sort_array(F.transform(matches, to_absolute_span)),
            lambda parts: F.filter(
                parts, lambda part, i: ~part.eqNullSafe(F.get(parts, i - 1))
            ),
        )
        return F.when(value.rlike("[+/]") & value.rlike("[_-]"), distinct).otherwise(
            F.array(run)
        )

    return F.flatten(F.transform(find_match_spans(text, TOKEN), split_run))


def _score_tokens(text: Column) -> Column:
    """Score the candidate tokens that fit an encoding. A higher `grade` means less random."""

    def score_token(match: Column, token: Column, encoding: Column) -> Column:
        length_bucket = F.length(F.bin(F.floor(F.length(token) / MIN_TOKEN_LENGTH))) - 1
        p_value_bin = F.floor(
            -BINS_PER_DECADE * F.log10(randomness_p_value(token, encoding))
        )
        fields = F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.concat_ws("/", encoding, length_bucket).alias("stratum"),
            length_bucket.alias("doublings"),
            F.least(p_value_bin, F.lit(MAX_BIN)).alias("grade"),
        )
        return F.when(encoding.isNotNull(), fields)

    def score_match(match: Column) -> Column:
        return let(
            F.rtrim(match["value"], F.lit("=")),
            lambda token: let(
                infer_encoding(token),
                lambda encoding: score_token(match, token, encoding),
            ),
        )

    tokens = F.transform(_extract_candidate_tokens(text), score_match)
    return F.filter(tokens, lambda token: token.isNotNull())


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text before, between and after `spans`, merging adjacent or overlapping spans."""
    gaps = F.zip_with(
        F.array_prepend(running_maxima(spans["end"]), 0),
        F.array_append(spans["start"], F.length(text)),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | i.isin(0, F.size(spans))
    )

    def extract_segment(data: Column, gap: Column) -> Column:
        content = F.substring(data, gap["start"] * 4 + 1, gap["length"] * 4)
        return F.decode(F.concat(F.lit(UTF32_BYTE_ORDER_MARK), content), "UTF-32")

    # UTF-32 is fixed-width, so segments can be sliced without scanning from the start of the text.
    utf32 = F.encode(text, "UTF-32")
    return let(
        utf32,
        lambda data: F.transform(valid_gaps, lambda gap: extract_segment(data, gap)),
    )
