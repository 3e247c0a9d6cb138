"""Licence scan: ordered signatures find licence notices, and surer finds put aside vaguer ones inside them."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from routeprivacy.llm.license_signatures import Signature, signatures
from routeprivacy.llm.word_arrays import PLAIN, text_chunks, word_bounds

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# White space as str.split knows it, for Arrow's patterns.
BLANKS = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = (
    "doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def phrase_places(words: list[str]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand consecutively, as (first word, label)."""
    found = []
    for at, word in enumerate(words):
        if word == "license":
            for phrase, label in PHRASES.items():
                start = at - len(phrase) + 1
                if start >= 0 and tuple(words[start : at + 1]) == phrase:
                    found.append((start, label))
    return sorted(found)


def detections(text: str, rules: tuple[Signature, ...]) -> list[tuple[int, int, Signature]]:
    """What the ordered ``rules`` find in lower-case ``text``, with every run of white space as one blank.

    So names and sentences are found across line breaks and in centred titles.
    A find that lies inside one of a surer or equally sure rule is dropped, so
    each notice keeps its most telling label.
    """
    text = " ".join(text.split())
    kept: list[tuple[int, int, Signature]] = []
    known: dict[str, bool] = {}
    # Starts of what is kept, ascending, and how far the finds up to each one reach.
    starts: list[int] = []
    reach: list[int] = []
    for rule in rules:
        if rule.keyword not in known:
            known[rule.keyword] = rule.keyword in text
        if not known[rule.keyword]:
            continue
        # Finds of one pattern never overlap, so only those of earlier rules can hold them.
        new = []
        for m in rule.pattern.finditer(text):
            before = bisect_right(starts, m.start())
            if not before or reach[before - 1] < m.end():
                new.append((m.start(), m.end(), rule))
        if new:
            kept += new
            spans = sorted((start, end) for start, end, _ in kept)
            starts = [start for start, _ in spans]
            reach = list(accumulate((end for _, end in spans), max))
    return kept


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): words, licence phrases, labels and how sure they are.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the plain phrases;
    ``labels`` adds what the signatures find, and ``score`` is the chance that at least
    one of all finds is right.  Texts without any keyword are only counted.

    Null text counts as empty: no words, no labels, score 0.  Repeated rows and null ids
    each give a row; an empty table gives none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signatures()
        keywords = "|".join(sorted({BLANKS.join(map(re.escape, r.keyword.split())) for r in rules} | {"license"}))
        for batch in batches:
            texts = batch.column("text")
            n_words = np.concatenate(
                [np.zeros(0, np.int64), *(word_bounds(data, bounds, PLAIN)[2] for _, data, bounds in text_chunks(texts))]
            )
            maybe = pc.match_substring_regex(texts, f"(?i){keywords}").fill_null(False)
            rows = {}
            for at in np.flatnonzero(maybe.to_numpy(zero_copy_only=False)).tolist():
                text = texts[at].as_py().translate(LOWER)
                places = phrase_places(WORD.findall(text)) if "license" in text else []
                found = detections(text, rules)
                base = {label for _, label in places}
                doubt = 1.0 if not base else 0.1
                for rule in {r.label: r for _, _, r in reversed(found)}.values():
                    doubt *= 1 - rule.weight
                rows[at] = (
                    len(places),
                    places[0][0] if places else None,
                    places[-1][0] if places else None,
                    ",".join(sorted(base)),
                    ",".join(sorted(base | {r.label for _, _, r in found})),
                    1 - doubt,
                )
            none = (0, None, None, "", "", 0.0)
            columns = zip(*(rows.get(at, none) for at in range(len(texts))), strict=True) if len(texts) else [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            made = [pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, type=pa.int64()), *made],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(scan, SCHEMA.format(kind=kind))
