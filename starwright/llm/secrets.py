"""Detect and redact credentials, including multi-part ones, using only built-in Spark functions.

A credential may have three parts: an identifier, a secret and an endpoint. Strong patterns are always reported. A weak
candidate, such as a URL or a user name, is reported only if an interval join finds a complementary part in its scope.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.corpus import row_key, sanitized_text
from starwright.operators.joins import broadcast_if_small
from starwright.sources.scratch import materialize

# Maximum number of characters between two parts of the same credential.
MAX_LINK_DISTANCE = 200
REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one part of a credential. Capture group `group` holds the value and must end where the match ends.

    `hint` is a cheaper prefilter regex used to skip texts. It must match every text that `pattern` matches.
    """

    name: str
    role: str
    pattern: str
    strong: bool = False
    group: int = 0
    min_length: int = 1
    hint: str | None = None


def build_assignment_pattern(
    name: str,
    role: str,
    key_regex: str,
    value_regex: str,
    min_length: int = 6,
    strong: bool = False,
) -> SecretPattern:
    """Build a `key = value` pattern. Its hint looks behind each `:` or `=` to avoid trying every key at every offset."""
    pattern = rf"""(?i)(?:{key_regex})["']?\x20*[:=]\x20*["']?({value_regex})"""
    return SecretPattern(
        name,
        role,
        pattern,
        strong,
        1,
        min_length,
        hint=rf"""[:=](?i)(?<=(?:{key_regex}|["'\x20]).)""",
    )


SECRET_PATTERNS = (
    build_assignment_pattern(
        "assign",
        "secret",
        "password|passwd|secret|token|api_?key",
        "[A-Za-z0-9+/_.=-]+",
        strong=True,
    ),
    SecretPattern("access", "identifier", "AKIA[A-Z0-9]{16,}", strong=True),
    SecretPattern("hex", "secret", "[0-9a-f]{24,}", strong=True),
    build_assignment_pattern(
        "passphrase", "secret", "pwd|pass|passphrase|_key|credential", r"""[^\s"',;]+"""
    ),
    SecretPattern(
        "blob",
        "secret",
        r"(?<![\w+/])(?=[\w+/]{32})(?=[a-zA-Z+/_]*+\d)(?=[a-z\d+/_]*+[A-Z])[\w+/]++={0,2}",
    ),
    build_assignment_pattern(
        "user",
        "identifier",
        "user|user_?name|login|client_?id|account",
        r"[\w.@+-]+",
        min_length=3,
    ),
    SecretPattern("url", "endpoint", r"""://([^\s"'<>]+)""", group=1),
    build_assignment_pattern(
        "host", "endpoint", "host|hostname|server|endpoint", r"[\w.:-]+"
    ),
)

# A blank line ends a scope.
_SCOPE_BREAK = SecretPattern("break", "break", r"\n[\x20\t\r]*+\n\s*+")


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return one row per finding: `row_key`, `kind`, `rank`, `start`, `value_start`, `end` and `linked`.

    `kind` is the pattern's name and `rank` is its index in `patterns`. Each pattern's matches are leftmost and
    non-overlapping, and those whose value is too short are dropped. Offsets are zero-based code points, end exclusive.
    A candidate is `linked` if its paragraph contains a complementary one within `max_distance`: a secret for an
    identifier or endpoint, and either of these for a secret. Null and empty texts have no findings, and duplicate rows
    are reported once.

    `doc_id` may be null. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    candidates = materialize(_find_candidates(docs, patterns), "parts")
    # Candidates within max_distance share a bin, so the interval join becomes an equi-join on small groups.
    bin_width = max(1, max_distance)
    is_secret = F.col("role") == "secret"

    def explode_bins(margin: int) -> Column:
        first_bin = F.floor((F.col("start") - margin) / bin_width)
        last_bin = F.floor((F.col("end") + margin) / bin_width)
        return F.explode(F.sequence(first_bin, last_bin)).alias("bin")

    left = candidates.select(
        "row_key",
        "scope",
        explode_bins(max_distance),
        is_secret.alias("side"),
        "rank",
        "start",
        "end",
    ).alias("ours")
    right = candidates.select(
        "row_key", "scope", explode_bins(0), (~is_secret).alias("side"), "start", "end"
    ).alias("theirs")
    conditions = [
        F.col(f"ours.{name}") == F.col(f"theirs.{name}")
        for name in ("row_key", "scope", "bin", "side")
    ]
    conditions.append(
        F.greatest("ours.start", "theirs.start") - F.least("ours.end", "theirs.end")
        <= max_distance
    )
    join_keys = ["row_key", "rank", "start"]
    linked = (
        left.join(right, conditions, "left_semi")
        .select(*join_keys, F.lit(True).alias("linked"))
        .distinct()
    )
    findings = (
        candidates.join(linked, join_keys, "left")
        .fillna({"linked": False})
        .filter(F.col("strong") | F.col("linked"))
    )
    return findings.select(
        "row_key", "kind", "rank", "start", "value_start", "end", "linked"
    )


def secrets_by_document(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return `doc_id` and a possibly empty `spans` array for each input row, sorted by start and then pattern rank."""
    span = F.struct("start", "rank", "kind", "end", "linked")
    doc_spans = (
        find_secrets(docs, patterns, max_distance)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    joined = docs.select(row_key(docs).alias("row_key")).join(
        doc_spans, "row_key", "left"
    )
    return joined.select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = REDACTION_MARKER,
    length_column: str | None = None,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each detected value with `marker`, preserving all rows and columns of `docs`.

    Overlapping or adjacent values share one marker. Texts without findings, including nulls, are unchanged. For
    redacted texts, `length_column` is updated to the new length.
    """
    preceding_rows = (
        Window.partitionBy("row_key")
        .orderBy("value_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = find_secrets(docs, patterns, max_distance).withColumn(
        "hidden_to", F.max("end").over(preceding_rows)
    )
    starts_redaction = F.col("hidden_to").isNull() | (
        F.col("hidden_to") < F.col("value_start")
    )
    retained_span = F.struct(
        F.coalesce("hidden_to", F.lit(0)).alias("start"),
        F.col("value_start").alias("end"),
    )
    edits = materialize(
        findings.groupBy("row_key").agg(
            F.sort_array(F.collect_list(F.when(starts_redaction, retained_span))).alias(
                "kept"
            ),
            F.max("end").alias("tail"),
        )
    )
    rows = docs.select(F.struct("*").alias("row"), row_key(docs).alias("row_key"))
    rows = rows.join(broadcast_if_small(edits), "row_key", "left")

    def redact_text(encoded: Column) -> Column:
        # UTF-32 is fixed-width, so slicing is O(slice length). The prepended BOM keeps decoding from stripping a BOM
        # that belongs to the text.
        def decode_slice(start: Column, end: Column) -> Column:
            segment = F.substring(
                encoded, (4 * start + 5).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.substring(encoded, 1, 4), segment), "UTF-32")

        segments = F.transform(
            "kept", lambda span: decode_slice(span["start"], span["end"])
        )
        return F.concat_ws(
            marker, segments, decode_slice(F.col("tail"), F.length(encoded) / 4)
        )

    utf32_text = F.encode(
        F.concat(F.lit("\N{BYTE ORDER MARK}"), F.make_valid_utf8("row.text")), "UTF-32"
    )
    rows = rows.withColumn(
        "redacted",
        F.when(F.col("tail").isNotNull(), _evaluate_once(utf32_text, redact_text)),
    )
    updates = {"text": F.col("redacted"), length_column: F.length("redacted")}
    original_columns = {name: F.col("row")[name] for name in docs.columns}
    return rows.select(
        *(
            (F.coalesce(updates[name], column) if name in updates else column).alias(
                name
            )
            for name, column in original_columns.items()
        )
    )


def _find_candidates(docs: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return every candidate match with its offsets and scope.

    Spark's regex extraction returns no offsets, so they are derived from a running sum of match and gap lengths.
    """
    patterns = (*patterns, _SCOPE_BREAK)
    matches = _evaluate_once(
        sanitized_text(),
        lambda text: F.concat(
            *(
                _extract_matches(text, *ranked_pattern)
                for ranked_pattern in enumerate(patterns)
            )
        ),
    )
    exploded = docs.select(
        row_key(docs).alias("row_key"), F.posexplode(matches)
    ).select("row_key", "pos", "col.*")
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row_key", "rank").orderBy("pos")
    )

    def get_pattern_field(field: str) -> Column:
        return F.lit([getattr(pattern, field) for pattern in patterns])[F.col("rank")]

    candidates = (
        exploded.distinct()
        .repartition("row_key")
        .withColumn("end", end)
        .filter(F.col("value_length") >= get_pattern_field("min_length"))
        .select(
            "row_key",
            "rank",
            get_pattern_field("name").alias("kind"),
            get_pattern_field("role").alias("role"),
            get_pattern_field("strong").alias("strong"),
            (F.col("end") - F.col("length")).alias("start"),
            (F.col("end") - F.col("value_length")).alias("value_start"),
            "end",
        )
    )
    is_break = F.col("role") == _SCOPE_BREAK.role
    scope = F.count_if(is_break).over(Window.partitionBy("row_key").orderBy("start"))
    return candidates.withColumn("scope", scope).filter(~is_break)


def _extract_matches(text: Column, rank: int, secret_pattern: SecretPattern) -> Column:
    """Return the length of each match, of its value, and of the gap since the previous match."""

    def measure_match(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.length(
                F.regexp_extract(match, secret_pattern.pattern, secret_pattern.group)
            ).alias("value_length"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0,
            F.slice(F.split(text, secret_pattern.pattern), 1, F.size(matches)),
        ).otherwise(matches)
        return F.zip_with(matches, gaps, measure_match)

    prefiltered_text = (
        F.when(text.rlike(secret_pattern.hint), text).otherwise("")
        if secret_pattern.hint
        else text
    )
    return _evaluate_once(
        F.regexp_extract_all(prefiltered_text, F.lit(secret_pattern.pattern), 0),
        zip_with_gaps,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced repeatedly or inside a lambda."""
    return F.transform(F.array(value), func)[0]
