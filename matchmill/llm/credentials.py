"""Find and redact secrets, linking the parts of multipart credentials. Built-in functions only.

Some matches are secrets on their own. Others are weak: ``user=alice``, a random-looking word or a host name
is harmless alone, but together they are a login. A weak match is reported only if an interval join
finds a complementary part close by in the same scope, a block of lines or a section of a settings file.
Finding them shuffles only the matches and the documents' keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from matchmill.llm.rows import document_key, wrap_in_struct, let
from matchmill.operators.checkpoints import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


@dataclass(frozen=True)
class Detector:
    """Leftmost, non-overlapping matches of ``pattern``; those in which ``demand`` is not found are dropped.

    Every match that stays must hold one of the ``cues``, so a text without any is spared the slower pattern.
    """

    kind: str
    role: str
    pattern: str
    cues: Sequence[str] = ("",)
    demand: str = ""
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_UNQUOTED_CHAR = r"""[^\s"'<>,;]"""
_RANDOM_TOKEN_PATTERN = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)(?!//)"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}+",
        cues=":=",
        demand=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{8}}",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, r"[0-9a-f]{32,}"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}{{3,}}",
        cues=":=",
        weak=True,
    ),
    Detector(
        "passcode",
        SECRET,
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret|token|key){_ASSIGNMENT_PATTERN}(?!\[){_UNQUOTED_CHAR}{{4,}}",
        cues=":=",
        weak=True,
    ),
    Detector(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        cues=digits,
        demand=_RANDOM_TOKEN_PATTERN,
        weak=True,
    ),
    Detector(
        "userinfo", SECRET, r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)", cues=["://"], weak=True
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z0-9])(?:[a-z][a-z0-9+]{{1,15}}+://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}){_UNQUOTED_CHAR}+",
        cues=":=",
        weak=True,
    ),
    Detector(
        "address",
        ENDPOINT,
        r"\d(?<![\d.]\d)\d{0,2}(?:\.\d{1,3}){3}:\d{2,5}",
        cues=":",
        weak=True,
    ),
)
# A blank line, a rule or a section heading ends a scope. Backtracking into the indentation would take quadratic time.
_SCOPE_END = Detector(
    "scope",
    BOUNDARY,
    r"\n[\x20\t]*+(?:-{3,}|\[[\w .-]+\])?[\x20\t\r]*(?=\n)",
    weak=True,
)


def _extract_matches(detector: Detector, rank: int) -> Column:
    """Every match in ``text`` with its length and the gap before it; positions are their running sum."""

    def described(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, nth: struct(
                lit(rank).alias("rank"),
                nth.alias("nth"),
                length(gaps[nth]).alias("gap"),
                length(match).alias("length"),
                match.rlike(detector.demand).alias("valid"),
            ),
        )

    is_cued = reduce(or_, map(col("text").contains, detector.cues))
    return let(
        when(is_cued, regexp_extract_all("text", lit(detector.pattern), 0)),
        lambda matches: when(
            size(matches) > 0,
            let(split("text", detector.pattern), lambda gaps: described(matches, gaps)),
        ).otherwise(array()),
    )


def _find_candidates(
    documents: DataFrame, detectors: tuple[Detector, ...]
) -> DataFrame:
    """The valid matches with their document's ``key``, their ``scope``, ``start`` and ``end``."""
    # Scopes matter only where two parts could be linked.
    matches = let(
        concat(
            *(
                _extract_matches(detector, rank)
                for rank, detector in enumerate(detectors)
            )
        ),
        lambda parts: when(
            size(parts) > 1, concat(parts, _extract_matches(_SCOPE_END, len(detectors)))
        ).otherwise(parts),
    )
    traits = {
        trait: lit([getattr(detector, trait) for detector in (*detectors, _SCOPE_END)])[
            col("rank")
        ]
        for trait in ("kind", "role", "weak")
    }
    of_its_kind = Window.partitionBy("key", "rank").orderBy("nth")
    so_far = Window.partitionBy("key").orderBy("start")
    return (
        documents.select(document_key().alias("key"), "text")
        .select("key", inline(matches))
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum(col("gap") + col("length")).over(of_its_kind))
        .filter("valid")
        .withColumns({"start": col("end") - col("length"), **traits})
        .withColumn("scope", count_if(col("role") == BOUNDARY).over(so_far))
        .withColumn(
            "certain_until",
            F.max(when(~col("weak"), col("end")).otherwise(0)).over(so_far),
        )
        .filter(
            (col("role") != BOUNDARY)
            & (~col("weak") | (col("end") > col("certain_until")))
        )
        .select("key", "scope", "start", "end", "rank", *traits)
    )


def _linked(candidates: DataFrame, reach: int) -> DataFrame:
    """The weak candidates that have a complementary part in their scope, at most ``reach`` code points away.

    A secret is complemented by an identifier or an endpoint, and those by a secret. The join is on
    stretches of the text, so a candidate meets only its neighbours however many a document has.
    """

    def by_stretch(rows: DataFrame, margin: int) -> DataFrame:
        first, last = (
            floor(edge / (reach + 1))
            for edge in (col("start") - margin, col("end") + margin)
        )
        return rows.withColumn("stretch", explode(sequence(first, last)))

    weak = by_stretch(candidates.filter("weak"), reach).alias("own")
    parts = by_stretch(candidates, 0).alias("part")
    complements = expr(
        f"""own.key = part.key and own.scope = part.scope and own.stretch = part.stretch
        and (own.role = '{SECRET}') != (part.role = '{SECRET}')
        and part.start <= own.end + {reach} and own.start <= part.end + {reach}
        and (part.start >= own.end or own.start >= part.end or 'userinfo' in (own.kind, part.kind))"""
    )
    return weak.join(parts, complements, "left_semi").drop("stretch").distinct()


def _with_spans(
    documents: DataFrame, reach: int, detectors: tuple[Detector, ...]
) -> DataFrame:
    candidates = materialize(_find_candidates(documents, detectors))
    reported = candidates.filter("not weak").unionByName(_linked(candidates, reach))
    ordered = sort_array(collect_list(struct("start", "rank", "end", "kind", "weak")))
    spans = reported.groupBy("key").agg(
        transform(ordered, lambda span: span.dropFields("rank")).alias("spans")
    )
    joined = wrap_in_struct(documents, key=document_key()).join(
        materialize(spans), "key", "left"
    )
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def find_secrets(
    documents: DataFrame, reach: int = 200, detectors: tuple[Detector, ...] = DETECTORS
) -> DataFrame:
    """Locate the secrets in every whole ``text``, whatever its length.

    Returns for each row its ``doc_id`` and ``spans``: structs of ``start``, ``end`` (code points from 0, end
    exclusive), ``kind`` and ``weak``, ordered by start and then as the detectors are. Spans of different kinds may
    overlap. A null or empty text has none. Every row is scanned on its own, whether its id is null or repeated.
    """
    return _with_spans(documents.select("doc_id", "text"), reach, detectors).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame,
    marker: str = "[SECRET]",
    length_column: str | None = None,
    reach: int = 200,
    detectors: tuple[Detector, ...] = DETECTORS,
) -> DataFrame:
    """The same rows and columns, with one marker in ``text`` for each stretch that ``find_secrets`` covers.

    Rows without secrets, null texts included, stay as they are. In the others the ``length_column``, if the
    documents have it, is set to the new number of code points.
    """
    text = col("row.text")
    # With starts and ends sorted separately, what no span covers lies between the nth end and the next start.
    ends = concat(array(lit(0)), sort_array("spans.end"))
    starts = concat("spans.start", array(length(text)))
    gaps = F.filter(
        arrays_zip(ends.alias("start"), starts.alias("end")),
        lambda gap, nth: (gap["start"] < gap["end"])
        | (nth == 0)
        | (nth == size("spans")),
    )
    kept = transform(
        gaps, lambda gap: substring(text, gap["start"] + 1, gap["end"] - gap["start"])
    )
    redacted = when(size("spans") > 0, array_join(kept, marker))
    row = col("row").withField("text", coalesce("redacted", text))
    if length_column in documents.columns:
        row = row.withField(
            length_column, coalesce(length("redacted"), col("row")[length_column])
        )
    rows = _with_spans(documents, reach, detectors).withColumn("redacted", redacted)
    return rows.select(row.alias("row")).select("row.*")
