"""Secret scan: credentials in texts, with weak candidates kept only where their other parts stand near."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprivacy.llm.columns import bind, running, text_of


@dataclass(frozen=True)
class SecretKind:
    """One kind of find: its pattern, the group whose length counts, and the part of a credential it is.

    Weak kinds are common in harmless text; they are reported only with other parts near.
    """

    name: str
    pattern: str
    group: int
    least: int
    part: str
    weak: bool = False


KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        "secret",
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{14,}", 0, 18, "identifier"),
    SecretKind("hex", r"[0-9a-f]{16,}", 0, 16, "secret"),
    SecretKind(
        "login",
        r"""(?i)\b(user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]{3,})""",
        2,
        3,
        "identifier",
        weak=True,
    ),
    SecretKind(
        "phrase",
        r"""(?i)\b(pass|pwd|passphrase|private_?key|credential)["']?\x20*[:=]\x20*["']?([^\s"']{6,})""",
        2,
        6,
        "secret",
        weak=True,
    ),
    SecretKind("address", r"""(?i)\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{4,}""", 0, 4, "endpoint", weak=True),
)
STRONG = tuple(k.name for k in KINDS if not k.weak)
SCOPE = 300


def _spans(text: Column, kind: SecretKind, rank: int) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end) in code points, short ones dropped after matching."""

    def places(found: Column) -> Column:
        lengths = F.transform(found, lambda m: F.length(m).cast("long"))
        gaps = F.transform(F.split(text, kind.pattern, -1), lambda g: F.length(g).cast("long"))
        steps = F.transform(lengths, lambda n, i: n + F.coalesce(F.get(gaps, i), F.lit(0).cast("long")))
        counted = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found
        ends = running(steps, lambda x, y: x + y)
        all_spans = F.transform(
            F.arrays_zip(lengths.alias("n"), ends.alias("end"), counted.alias("counted")),
            lambda s: F.struct(
                (s["end"] - s["n"]).alias("start"),
                F.lit(rank).alias("rank"),
                s["end"].alias("end"),
                (F.length(s["counted"]) >= kind.least).alias("fits"),
            ),
        )
        kept = F.filter(all_spans, lambda s: s["fits"])
        return F.transform(kept, lambda s: F.struct(s["start"], s["rank"], s["end"]))

    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return bind(found, lambda m: F.when(F.size(m) > 0, places(m)).otherwise(none))


def _linked(spans: Column, scope: int) -> Column:
    """Of the sorted ``spans``, the strong ones, and the weak ones with complementary parts near.

    An identifier needs a secret, a secret needs an identifier, and an endpoint
    needs both.  Near means that at most ``scope`` characters lie between two spans,
    however long they are.
    """

    def beside(part: str) -> Column:
        """Per span, whether one of ``part`` is near: the one before that ends last, or the next to start."""
        ranks = [i for i, k in enumerate(KINDS) if k.part == part]

        def places(side: str) -> Column:
            return F.transform(spans, lambda s: F.when(s["rank"].isin(ranks), s[side]))

        ends = running(places("end"), F.greatest)
        starts = F.reverse(running(F.reverse(places("start")), F.least))
        return F.transform(
            F.arrays_zip(spans.alias("s"), ends.alias("end"), starts.alias("start")),
            lambda p: F.coalesce((p["s"]["start"] - p["end"] <= scope) | (p["start"] - p["s"]["end"] <= scope), F.lit(False)),
        )

    def kept(near: Column) -> Column:
        def fits(s: Column, i: Column) -> Column:
            part = F.get(F.array(*(F.lit(k.part) for k in KINDS)), s["rank"])
            secret = (part == "secret") | F.get(near["secret"], i)
            identifier = (part == "identifier") | F.get(near["identifier"], i)
            return (s["rank"] < len(STRONG)) | (secret & identifier)

        return F.filter(spans, fits)

    return bind(F.struct(*(beside(part).alias(part) for part in ("secret", "identifier"))), kept)


def _places(text: Column, scope: int) -> Column:
    """All finds in ``text`` that count, sorted."""

    def chosen(found: Column) -> Column:
        several = F.exists(found, lambda s: s["rank"] >= len(STRONG)) & (F.size(found) > 1)
        return F.when(several, _linked(found, scope)).otherwise(_strong(found))

    return bind(F.sort_array(F.concat(*(_spans(text, k, i) for i, k in enumerate(KINDS)))), chosen)


def _strong(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["rank"] < len(STRONG))


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``documents`` (doc_id, text) with ``base`` and ``spans``: sorted arrays of (start, rank, end).

    ``rank`` is a position in ``KINDS``; positions are code points, the end
    exclusive.  ``base`` holds the strong finds, ``spans`` also the linked weak ones.
    Null text counts as empty.  Every input row gives one output row, repeated rows
    and null ids included; an empty table gives none.
    """
    found = documents.select("doc_id", text_of("text").alias("text")).select("doc_id", _places(F.col("text"), scope).alias("spans"))
    return found.select("doc_id", _strong(F.col("spans")).alias("base"), "spans")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )


def secret_spans(documents: DataFrame) -> DataFrame:
    """Per document, how many secrets of each strong kind it holds, and where all finds stand."""

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{name}") for rank, name in enumerate(STRONG)]
    return find_secrets(documents).select(
        "doc_id",
        *counts,
        F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every run of overlapping spans replaced by the name of its first kind in brackets."""
    names = F.array(*(F.lit(k.name) for k in KINDS))

    def cut(sorted_spans: Column) -> Column:
        ends = running(F.transform(sorted_spans, lambda s: s["end"]), F.greatest)

        def piece(s: Column, i: Column) -> Column:
            before = F.coalesce(F.get(ends, i - 1), F.lit(0).cast("long"))
            kept = F.substring(text, (before + 1).cast("int"), (s["start"] - before).cast("int"))
            mark = F.concat(F.lit("["), F.get(names, s["rank"]), F.lit("]"))
            return F.when((s["start"] >= before) | (i == 0), F.concat(kept, mark)).otherwise("")

        rest = F.substring(text, (F.array_max(ends) + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(F.transform(sorted_spans, piece), ""), rest)

    return F.when(F.size(spans) > 0, bind(spans, cut)).otherwise(text)


def mask_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``documents`` with all columns, every found secret masked in ``text`` and ``n_chars`` counted anew.

    Every row is masked by the finds in its own text.  Documents without finds stay
    exactly as they are, null text included.
    """
    text, document = F.col("document.text"), F.col("document")
    found = documents.select(F.struct("*").alias("document"), _places(text_of("text"), scope).alias("places"))
    new = found.select("document", F.when(F.size("places") > 0, masked(text, F.col("places"))).alias("masked"))
    made = {"text": F.coalesce("masked", text), "n_chars": F.coalesce(F.length("masked").cast("long"), document["n_chars"])}
    return new.select(*(made.get(c, document[c]).alias(c) for c in documents.columns))
