"""Detect and redact secrets and related credential parts in text, using only Spark SQL.

Some patterns are always reported. Others, such as a high-entropy token, a short password, a
username or an address, are weak signals on their own. Each secret is therefore joined to nearby
identifiers and endpoints in the same *scope*, and weak matches are reported only if the combined
evidence is high enough. A scope ends at a blank line, section header, horizontal rule, code fence
or closing brace, so the key of one profile is not paired with the secret of the next.

Texts are scanned once, and only offsets are shuffled. The interval join is an equi-join on bins of
width ``reach``, which bounds the number of candidates per part regardless of text length.
Offsets are 0-based and measured in code points, and end offsets are exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.documents import join_findings, row_key, sanitized_text
from foldwise.llm.words import let
from foldwise.session import materialize_as_parquet, tidy

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Detects one kind of credential part as leftmost non-overlapping matches of a Java regex.

    Matches of ``pattern`` are dropped unless they also contain a match of ``confirmation``.
    ``evidence`` is the score the part contributes to a credential. If ``stands_alone`` is true, the
    part is reported even when it does not belong to a credential.
    """

    kind: str
    role: str
    evidence: int
    pattern: str
    confirmation: str = ""
    stands_alone: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{1,251}[A-Za-z0-9](?::\d{1,5})?"
_USERINFO_CHAR = r"[^\s:/@]"
_SECRET_ASSIGNMENT = (
    f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}"
)
_SERVICE_SCHEMES = (
    r"(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|smtps?)://"
)
_NO_USERINFO = r"(?![^\s/@]{1,200}@)"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        3,
        f"{_SECRET_ASSIGNMENT}{_VALUE_CHAR}+",
        f"^{_SECRET_ASSIGNMENT}{_VALUE_CHAR}{{12}}",
        True,
    ),
    Detector("access", IDENTIFIER, 3, "AKIA[A-Z0-9]{14,}", stands_alone=True),
    Detector("hex", SECRET, 1, "[0-9a-f]{16,}", stands_alone=True),
    Detector(
        "opaque",
        SECRET,
        1,
        r"""(?<![^\s"'=:,;(])[A-Za-z0-9+/_-]{20,128}+={0,2}(?![A-Za-z0-9+/_-])""",
        confirmation=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
    ),
    Detector(
        "password",
        SECRET,
        2,
        rf"""(?i)p(?:assword|asswd|assphrase|wd){_ASSIGNMENT_OPERATOR}[^\s"',;]{{4,128}}""",
        confirmation=f"^(?!{_SECRET_ASSIGNMENT}{_VALUE_CHAR}{{12}})",
    ),
    Detector(
        "url_password",
        SECRET,
        2,
        f"(?<=:)(?<=://{_USERINFO_CHAR}{{1,64}}:){_USERINFO_CHAR}{{3,128}}(?=@)",
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        1,
        f"(?<=://){_USERINFO_CHAR}{{1,64}}(?=:{_USERINFO_CHAR}{{3,128}}@)",
    ),
    Detector(
        "user",
        IDENTIFIER,
        1,
        rf"(?i)(?:user(?:_?name)?|login|(?:user|client|key|account)_?id){_ASSIGNMENT_OPERATOR}[\w.@-]{{2,128}}",
    ),
    Detector(
        "service",
        ENDPOINT,
        2,
        f"(?i)(?:{_SERVICE_SCHEMES}|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?:[a-z]{{2,16}}://)?+)"
        f"{_NO_USERINFO}{_HOST}",
    ),
    Detector(
        "url",
        ENDPOINT,
        1,
        f"(?:https?://{_NO_USERINFO}|(?<=@)(?<=:{_USERINFO_CHAR}{{3,128}}@)){_HOST}",
    ),
)


@dataclass(frozen=True)
class ScanConfig:
    """Settings for detecting parts and linking them into credentials.

    Parts are linked if they do not overlap and are at most ``reach`` code points apart. For each
    other role, a secret is paired with the linked part with the highest evidence, breaking ties by
    distance and then position. A credential needs at least one such part and a total evidence of at
    least ``min_evidence``.
    """

    detectors: Sequence[Detector] = DETECTORS
    scope_end: str = r"\n[ \t\r]*+(?=\n|\[|---|```)|\}"
    reach: int = 200
    min_evidence: int = 3

    def of_detector(self, index: Column, field_name: str) -> Column:
        """Look up a field of the detector at ``index``."""
        return F.get(
            F.lit([getattr(detector, field_name) for detector in self.detectors]), index
        )


_SCOPE_END = -1


def _prefix_sums(numbers: Column) -> Column:
    """Return inclusive prefix sums. Uses stride doubling, as repeated appends are quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def accumulate(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(exponents, values, add_shifted)

    return let(numbers, accumulate)


def _find_matches(
    text: Column, detector_index: int, pattern: str, confirmation: str = ""
) -> Column:
    """Return ``start, detector, end`` per match, deriving offsets from match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        def to_confirmed_span(match: Column, end: Column) -> Column:
            start = (end - F.length(match)).alias("start")
            span = F.struct(
                start, F.lit(detector_index).alias("detector"), end.alias("end")
            )
            return F.when(match.rlike(confirmation), span)

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, _prefix_sums(end_deltas), to_confirmed_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_credential_parts(text: Column, rule: ScanConfig) -> Column:
    """Return the credential parts in a text, each with its ``scope``.

    Weak identifier and endpoint detectors run only if a secret or standalone part is found.
    """
    first_pass = []
    second_pass = [_find_matches(text, _SCOPE_END, rule.scope_end)]
    for index, detector in enumerate(rule.detectors):
        target_pass = (
            first_pass
            if detector.stands_alone or detector.role == SECRET
            else second_pass
        )
        target_pass.append(
            _find_matches(text, index, detector.pattern, detector.confirmation)
        )

    def assign_scopes(parts: Column) -> Column:
        scopes = _prefix_sums(
            F.transform(parts, lambda p: (p.detector == _SCOPE_END).cast("int"))
        )
        scoped_parts = F.zip_with(
            parts, scopes, lambda part, scope: part.withField("scope", scope)
        )
        return F.filter(scoped_parts, lambda part: part.detector != _SCOPE_END)

    def run_second_pass(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(F.sort_array(F.concat(matches, *second_pass)), assign_scopes),
        )

    return let(F.concat(*first_pass), run_second_pass)


@dataclass(frozen=True)
class SecretScan:
    """Materialized scan results: ``row, start, detector, end, scope`` for every candidate part.

    Null texts, empty texts, texts without matches and empty input produce no rows. Rows with the
    same id and text count as one document, and null ids stay null. Other columns are not read.
    """

    parts: DataFrame
    rule: ScanConfig

    @classmethod
    def of(cls, docs: DataFrame, rule: ScanConfig = ScanConfig()) -> SecretScan:
        """Scan the full text of every document."""
        texts = docs.select(row_key(), sanitized_text())
        parts = texts.select(
            "row",
            F.inline(
                let(F.col("text"), lambda text: _find_credential_parts(text, rule))
            ),
        )
        return cls(materialize_as_parquet(parts.distinct()), rule)

    def credentials(self) -> DataFrame:
        """Return ``row, doc_id, secret, identifier, endpoint, evidence`` for each credential.

        Missing parts are null.
        """
        rule = self.rule
        start = F.col("start")
        end = F.col("end")
        role = rule.of_detector(F.col("detector"), "role")

        def explode_into_bins(
            parts: DataFrame, span_alias: str, *offsets: Column
        ) -> DataFrame:
            bin_ids = F.array(
                *(F.floor(offset / max(rule.reach, 1)) for offset in offsets)
            )
            bin_id = F.explode(F.array_distinct(bin_ids)).alias("cell")
            return parts.select("row", "scope", bin_id, self._span().alias(span_alias))

        def get_evidence(part: Column) -> Column:
            return F.coalesce(rule.of_detector(part.detector, "evidence"), F.lit(0))

        search_offsets = start - rule.reach, start, end, end + rule.reach
        secrets = explode_into_bins(
            self.parts.where(role == SECRET), SECRET, *search_offsets
        )
        non_secrets = explode_into_bins(
            self.parts.where(role != SECRET), "other", start, end
        )
        secret, other = F.col(SECRET), F.col("other")
        gap = F.greatest(other.start - secret.end, secret.start - other.end)
        pairs = secrets.join(non_secrets.hint("merge"), ["row", "scope", "cell"])

        def select_best_part(role_name: str) -> Column:
            has_role = rule.of_detector(other.detector, "role") == role_name
            return F.min(
                F.when(has_role, F.struct(-get_evidence(other), gap, other))
            ).other.alias(role_name)

        linked = pairs.where(gap.between(0, rule.reach)).groupBy("row", SECRET)
        linked = linked.agg(select_best_part(IDENTIFIER), select_best_part(ENDPOINT))
        total_evidence = (
            get_evidence(secret) + get_evidence(F.col(IDENTIFIER))
        ) + get_evidence(F.col(ENDPOINT))
        confirmed = linked.withColumn("evidence", total_evidence).where(
            total_evidence >= rule.min_evidence
        )
        return confirmed.select(
            "row", "row.doc_id", SECRET, IDENTIFIER, ENDPOINT, "evidence"
        )

    def spans(self) -> DataFrame:
        """Return ``row, spans``: the distinct parts that are standalone or belong to a credential.

        Each span is a ``start, detector, end, kind`` struct, and spans are sorted by those fields.
        """
        is_standalone = self.rule.of_detector(F.col("detector"), "stands_alone")
        standalone_spans = self.parts.where(is_standalone).select(
            "row", self._span().alias("span")
        )
        credential_parts = F.explode(
            F.array_compact(F.array(SECRET, IDENTIFIER, ENDPOINT))
        )
        spans_by_row = standalone_spans.union(
            self.credentials().select("row", credential_parts)
        ).groupBy("row")
        return materialize_as_parquet(
            spans_by_row.agg(F.sort_array(F.collect_set("span")).alias("spans"))
        )

    def _span(self) -> Column:
        kind = self.rule.of_detector(F.col("detector"), "kind").alias("kind")
        return F.struct("start", "detector", "end", kind)


@tidy
def redact_secrets(
    docs: DataFrame, rule: ScanConfig = ScanConfig(), mask: str = "*"
) -> DataFrame:
    """Replace each code point of the reported spans in ``text`` with ``mask``.

    All rows are returned, including duplicates. Null texts and texts without spans are unchanged,
    and other columns pass through.
    """
    spans = F.col("spans")

    def make_boundary(offset: Column, depth_delta: int) -> Column:
        return F.struct(offset.alias("offset"), F.lit(depth_delta).alias("step"))

    def apply_mask(chars: Column, boundaries: Column) -> Column:
        def render_segment(depth: Column, index: Column) -> Column:
            start = boundaries[index]["offset"]
            length = (
                F.coalesce(F.get(boundaries, index + 1)["offset"], F.size(chars))
                - start
            )
            original = F.array_join(F.slice(chars, start + 1, length), "")
            return F.when(depth > 0, F.repeat(F.lit(mask), length)).otherwise(original)

        return F.array_join(
            F.transform(_prefix_sums(boundaries["step"]), render_segment), ""
        )

    span_starts = F.transform(spans, lambda span: make_boundary(span.start, 1))
    span_ends = F.transform(spans, lambda span: make_boundary(span.end, -1))
    boundaries = F.sort_array(
        F.concat(F.array(make_boundary(F.lit(0), 0)), span_starts, span_ends)
    )
    text = F.col("doc.text")
    chars = F.split(F.make_valid_utf8(text), "")
    redacted = let(
        chars,
        lambda char_array: let(
            boundaries, lambda bounds: apply_mask(char_array, bounds)
        ),
    )
    doc = F.col("doc").withField(
        "text", F.when(spans.isNull(), text).otherwise(redacted)
    )
    findings = SecretScan.of(docs, rule).spans()
    return join_findings(docs, findings, "left").select(F.inline(F.array(doc)))
