"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form.  Around them stand words that
may disclose them even when they are masked: a rare nickname that always
stands next to one telephone number is as good as the number.  How much a
term discloses about an entity is its pointwise mutual information with it,
as a share of all the information the entity carries:

    log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

The counts come from the whole corpus.  Copies of a passage, told by a wide
stretch of text around the entity, count as one observation, and a term needs several.  Terms above a threshold are
generalised, and those that all but name the entity are removed, in every text
and wherever they stand: the nickname tells whose number it was without it too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.token_hash import letter_classes, row_slices, text_bytes, tokens
from touchline.plans.publish import write_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NEAR = re.compile(r"[A-Za-z\u0080-\U0010ffff]+")
CONTEXT_CHARS = 200
PASSAGE_CHARS = 500
FILTER_SLOTS = 1 << 20
LEAST_OBSERVATIONS = 3
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95
SPAN = "struct<kind: string, start: long, end: long>"

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @; the part before it is the longest that the last address leaves."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def personal_data(text: str) -> list[Span]:
    """(kind, start, end) of every address and number, by kind and then place; ends are exclusive."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _context(text: str, span: Span, taken: list[Span]) -> list[tuple[str, int, int]]:
    """The words on either side, on other lines too, without personal data."""
    low, high = max(0, span[1] - CONTEXT_CHARS), min(len(text), span[2] + CONTEXT_CHARS)
    taken = [s for s in taken if s[1] < high and low < s[2]]
    words = [(m[0].lower(), *m.span()) for m in NEAR.finditer(text, low, high)]
    words = [w for w in words if not any(w[1] < b and a < w[2] for _, a, b in taken)]
    if words and low and words[0][1] == low and NEAR.match(text[low - 1]):
        words = words[1:]  # it is cut
    if words and words[-1][2] == high and NEAR.match(text[high:high + 1]):
        words = words[:-1]
    return words


def _passage(text: str, span: Span) -> int:
    """A number for the text far around, by which copies are told."""
    around = text[max(0, span[1] - PASSAGE_CHARS):span[2] + PASSAGE_CHARS]
    return xxhash.xxh3_64_intdigest(" ".join(around.lower().split()).encode("utf-8", "replace")) - (1 << 63)


def observations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans, near): the personal data of each whole text, and the words around each piece of it."""
    near = "struct<entity: string, passage: long, term: string, start: long, end: long>"

    @F.arrow_udf(f"struct<spans: array<{SPAN}>, near: array<{near}>>")
    def observe(texts: pa.Array) -> pa.Array:
        rows = []
        for scalar in texts:
            text = scalar.as_py() or ""
            spans, words = personal_data(text), []
            for span in spans:
                value = text[span[1]:span[2]]
                entity = f"{span[0]}:{value.lower() if span[0] in ('email', 'ip') else _digits(value)}"
                passage = _passage(text, span)
                words += [{"entity": entity, "passage": passage, "term": w, "start": a, "end": b} for w, a, b in _context(text, span, spans)]
            rows.append({"spans": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans], "near": words})
        place = [("start", pa.int64()), ("end", pa.int64())]
        names = [("entity", pa.string()), ("passage", pa.int64()), ("term", pa.string())]
        return pa.array(rows, pa.struct([("spans", pa.list_(pa.struct([("kind", pa.string()), *place]))), ("near", pa.list_(pa.struct([*names, *place])))]))

    made = docs.select(F.col(id_col).alias("id"), observe(text_col).alias("o"))
    return made.select("id", "o.spans", "o.near")


def _term_hash(column: str):
    @F.arrow_udf("long")
    def hashed(terms: pa.Array) -> pa.Array:
        parts = [t.hashes.view(np.int64) for t in tokens(terms, letter_classes())]
        return pa.array(np.concatenate([*parts, np.zeros(0, dtype=np.int64)]))

    return hashed(column)


def _wanted(terms: DataFrame) -> np.ndarray:
    """A small table that rules out most words other than ``terms(hash)``."""
    slots = [r.slot for r in terms.select(F.pmod("hash", F.lit(FILTER_SLOTS)).alias("slot")).distinct().collect()]
    wanted = np.zeros(FILTER_SLOTS, dtype=bool)
    wanted[slots] = True
    return wanted


def _document_counts(docs: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """(hash, docs): in how many texts each of ``terms(hash)`` stands, and chance others."""
    wanted = _wanted(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in tokens(batch.column(0), letter_classes()):
                at = np.flatnonzero(wanted[found.hashes.view(np.int64) % FILTER_SLOTS])
                row = np.searchsorted(found.rows, at, side="right")
                pairs = np.unique(np.stack([found.hashes[at].view(np.int64), row]), axis=1)
                hashes, docs = np.unique(pairs[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(docs)], names=["hash", "docs"])

    return docs.select(text_col).mapInArrow(count, "hash long, docs long").groupBy("hash").agg(F.sum("docs").alias("docs"))


def _places(docs: DataFrame, id_col: str, text_col: str, terms: DataFrame) -> DataFrame:
    """(id, start, end, disclosure): everywhere that ``terms(term, disclosure)`` stand, in small letters, capitals or with a capital."""
    forms = terms.select(F.explode(F.array("term", F.initcap("term"), F.upper("term"))).alias("term"), "disclosure")
    forms = forms.withColumn("hash", _term_hash("term")).groupBy("hash").agg(F.max("disclosure").alias("disclosure"))
    wanted = _wanted(forms)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for (first, _), found in zip(row_slices(offsets), tokens(batch.column(1), letter_classes()), strict=True):
                at = np.flatnonzero(wanted[found.hashes.view(np.int64) % FILTER_SLOTS])
                if len(at):
                    row = first + np.searchsorted(found.rows, at, side="right") - 1
                    letters = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
                    start = letters[found.starts[at]] - letters[offsets[row] - offsets[first]]
                    end = start + letters[found.starts[at] + found.lengths[at]] - letters[found.starts[at]]
                    columns = [batch.column(0).take(pa.array(row)), *map(pa.array, (found.hashes[at].view(np.int64), start, end))]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "hash", "start", "end"])

    rows = docs.select(F.col(id_col).alias("id"), text_col)
    found = rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, hash long, start long, end long")
    return found.join(forms, "hash").select("id", "start", "end", "disclosure")


def disclosures(docs: DataFrame, observed: DataFrame, text_col: str = "text", least: float = GENERALISE_FROM) -> DataFrame:
    """(entity, term, disclosure) for terms that disclose at least that share of an entity."""
    placed = observed.select("id", F.explode("near").alias("n")).select("id", "n.entity", "n.passage", "n.term")
    near = placed.drop("id").distinct()
    entities = near.groupBy("entity").agg(F.count_distinct("passage").alias("seen")).where(F.col("seen") >= LEAST_OBSERVATIONS)
    together = near.groupBy("entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= LEAST_OBSERVATIONS)
    beside = placed.select("id", "term").distinct().groupBy("term").agg(F.count("*").alias("beside"))
    total = F.lit(float(max(observed.count(), 2)))

    def share(texts: Column) -> Column:
        return F.log(total * F.col("both") / (F.col("seen") * texts)) / F.log(F.greatest(total / F.col("seen"), F.lit(2.0)))

    # A term is in at least as many texts as it is seen in beside any entity, which already rules out common words.
    pairs = together.join(entities, "entity").join(beside, "term").where(share(F.greatest("both", "beside")) >= least)
    pairs = write_table(docs.sparkSession, pairs.withColumn("hash", _term_hash("term")), "term-pairs")
    counted = pairs.join(_document_counts(docs, text_col, pairs), "hash", "left")
    disclosure = share(F.greatest("both", "beside", "docs")).alias("disclosure")
    return counted.select("entity", "term", disclosure).where(F.col("disclosure") >= least)


def disclosing_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans, terms): personal data by form, and the terms that disclose any of it, wherever they stand.

    ``terms`` has start, end and disclosure of each, in order of place.  NULL
    and empty texts have neither.  Rows that share an id share their terms.
    """
    observed = write_table(docs.sparkSession, observations(docs, id_col, text_col), "personal-data")
    near = observed.select("id", F.explode("near").alias("n")).select("id", "n.entity", "n.term", "n.start", "n.end")
    disclosing = write_table(docs.sparkSession, disclosures(docs, observed, text_col), "disclosing-terms")
    told = near.join(disclosing, ["entity", "term"]).select("id", "start", "end", "disclosure")
    told = told.unionAll(_places(docs, id_col, text_col, disclosing))
    told = told.groupBy("id", "start", "end").agg(F.max("disclosure").alias("disclosure"))
    told = told.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "disclosure"))).alias("terms"))
    none = F.expr("cast(array() as array<struct<start: long, end: long, disclosure: double>>)")
    # A name inside an address goes with the address.
    apart = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return observed.select("id", "spans").join(told, "id", "left").withColumn("terms", F.coalesce(apart, none))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, and disclosing terms generalised or removed."""
    found = disclosing_spans(docs, id_col, text_col).where((F.size("spans") > 0) | (F.size("terms") > 0)).dropDuplicates(["id"])
    found = found.select(F.col("id").alias("_id"), F.col("spans").alias("_spans"), F.col("terms").alias("_terms"))

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array, terms: pa.Array) -> pa.Array:
        out = []
        for text, own, told in zip(texts.to_pylist(), spans.to_pylist(), terms.to_pylist(), strict=True):
            cuts = [(s["start"], s["end"], f"<{s['kind']}>") for s in own or ()]
            cuts += [(t["start"], t["end"], "" if t["disclosure"] >= REMOVE_FROM else "<word>") for t in told or ()]
            parts, at = [], 0
            for start, end, name in sorted(cuts):
                if start >= at:
                    parts += [text[at:start], name]
                at = max(at, end)
            out.append(text if text is None else "".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    joined = docs.join(found, docs[id_col] == found["_id"], "left")
    return joined.withColumn(text_col, mask(F.col(text_col), F.col("_spans"), F.col("_terms"))).drop("_id", "_spans", "_terms")
