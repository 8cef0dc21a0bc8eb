"""Benchmark items inside documents, found by templates.

Names, numbers and units become typed placeholders, so that a question with other
parameters has the same template. Windows of template words are hashed and joined with those
of the benchmark. Windows that are mostly placeholders and items shorter than a window are
joined by their words with all values instead. Over a whole occurrence of an item each of its
names stands for the one that takes its place most often; windows with another name there don't
count. A number or unit may play several roles and stand for several values.

A small bit map of all benchmark windows goes to every task, so only windows that are likely
to be in the benchmark leave their text, each with its own values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetable.llm.texts import stored

# Units of measure and money, as they follow a number.
UNITS = "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l gal s sec min h hr hours days weeks years kmh mph w kw kwh v a j cal kcal usd eur dollars euros cents percent".split()
_NAME, _NUMBER, _UNIT, _CAPITAL = "\x01", "\x02", "\x03", "\x04"
_PUNCTUATION = ".,;:!?\"'()[]"
#: Entries of 64 bits in the largest bit map, 1 MB.
_MOST_ENTRIES = 1 << 17


def marked_words(text: Column) -> Column:
    """The words of a text in lower case without punctuation; names, numbers and units keep
    their value behind a mark of their type. A name is a capitalised word that also stands
    inside a sentence of the text."""
    t = F.translate(F.coalesce(text.cast("string"), F.lit("")), _NAME + _NUMBER + _UNIT + _CAPITAL, "")
    t = F.regexp_replace(t, r"(?=\p{Lu})(?<=[\p{Ll},] )\p{Lu}\p{L}*", _NAME + "$0")
    # Only a text with names can have some at the start of a sentence, too.
    t = F.when(F.contains(t, F.lit(_NAME)), F.regexp_replace(t, rf"(?<![\p{{L}}{_NAME}])\p{{Lu}}\p{{L}}*", _CAPITAL + "$0")).otherwise(t)
    t = F.regexp_replace(t, r"\d+(?:[.,:/]\d+)*", _NUMBER + "$0")
    t = F.regexp_replace(t, rf"({_NUMBER}\S+?) ?((?:{'|'.join(sorted(UNITS, key=len, reverse=True))})\b|[%$€£])", f"$1 {_UNIT}$2")
    return F.split(F.trim(F.translate(F.lower(t), _PUNCTUATION, "")), r"\s+")


def settle_names(marked: Column) -> Column:
    """Marked words in which capitalised words are names or ordinary words."""
    names = F.array_distinct(F.filter(marked, lambda w: w.startswith(_NAME)))
    named = lambda w: F.concat(F.lit(_NAME), F.substring(w, 2, 1 << 30))
    # Names are listed once for each text, not once for each word.
    settled = F.transform(F.array(F.struct(marked.alias("words"), names.alias("names"))), lambda t: F.transform(
        t["words"], lambda w: F.when(w.startswith(_CAPITAL) & F.array_contains(t["names"], named(w)), named(w)).otherwise(F.translate(w, _CAPITAL, ""))
    ))
    return F.when(F.size(names) > 0, settled[0]).otherwise(marked)


def template_words(marked: Column) -> Column:
    """Marked words without the values behind the marks."""
    joined = F.regexp_replace(F.array_join(marked, " "), f"([{_NAME}-{_UNIT}])\\S*", "$1")
    return F.split(joined, " ")


def plain_words(marked: Column) -> Column:
    """Marked words without the marks."""
    return F.split(F.translate(F.array_join(marked, " "), _NAME + _NUMBER + _UNIT, ""), " ")


def _windows(words: Column, length: int) -> Column:
    """Hashes of all windows of `length` words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))


def _bit_map(hashes: DataFrame, n: int) -> tuple[Column, int]:
    """A list of 64-bit entries in which two bits stand for each of the `n` hashes, and its
    length: 32 bits for each hash up to the largest map."""
    size = min(_MOST_ENTRIES, 1 << max(n // 2, 1).bit_length())
    bits = hashes.select(F.explode(F.array("hash", F.shiftrightunsigned("hash", 32))).alias("h"))
    entry = F.pmod(F.shiftright("h", 6), F.lit(size))
    rows = bits.groupBy(entry.alias("entry")).agg(F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")).collect()
    entries = ["0"] * size
    for row in rows:
        entries[row["entry"]] = str(row["bits"])
    return F.split(F.lit(",".join(entries)), ",").cast("array<long>"), size


def _likely(hashes: Column, known: tuple[Column, int]) -> Column:
    """The places (from 1) and hashes of a list that are in a bit map."""
    entries, size = known
    has = lambda h: F.getbit(F.element_at(entries, (F.pmod(F.shiftright(h, 6), F.lit(size)) + 1).cast("int")), h.bitwiseAND(63).cast("int")) == 1
    placed = F.transform(hashes, lambda h, i: F.when(has(h) & has(F.shiftrightunsigned(h, 32)), F.struct((i + 1).alias("at"), h.alias("hash"))))
    return F.filter(placed, lambda p: p.isNotNull())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, least_windows: int = 6, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row (doc_id, item_id, n_windows, share, reworded) for each document and benchmark
    item whose templates share `least_windows` windows of `window` words, or all windows of a
    shorter item, with names that agree. `share` is the part of the item's windows that was
    found; `reworded` says whether any slot has another value than in the item.

    Windows that are mostly placeholders count only where a document has the same values. An
    item of fewer than `window` words is one window and is found word for word, so an item of
    one common word is found in many documents. Null or empty texts match nothing. Rows with null ids are kept
    under a null id. Repeated rows count once.
    """
    items = benchmark.select("item_id", marked_words(F.col("text")).alias("marked")).select("item_id", settle_names(F.col("marked")).alias("marked")).distinct()
    items = items.where(F.array_join("marked", "") != "").withColumn("length", F.least(F.size("marked"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("marked") - F.col("length") + 1)).alias("item_at")
    words = items.select("item_id", "length", starts, "marked").withColumn("item_words", F.slice("marked", F.col("item_at"), F.col("length"))).drop("marked")
    slots = F.size(F.filter("item_words", lambda w: w.rlike(f"^[{_NAME}-{_UNIT}]")))
    words = words.withColumn("verbatim", (F.col("length") < window) | (slots > window // 2))
    # Windows to be found word for word are sought by their first 1, 2, 4, … words.
    sought = reduce(lambda longer, n: F.when(F.col("length") >= n, F.lit(n)).otherwise(longer), [n for n in (2**i for i in range(window.bit_length())) if n <= window], F.lit(0))
    words = words.withColumn("sought", F.when(F.col("verbatim"), sought).otherwise(0))
    plain = plain_words(F.col("item_words"))
    words = words.withColumn("hash", F.when(F.col("verbatim"), F.xxhash64(F.slice(plain, F.lit(1), F.greatest("sought", F.lit(1))))).otherwise(F.xxhash64(template_words(F.col("item_words")))))
    words = stored(words, "benchmark-windows")
    counts = {0: 0} | {r["sought"]: r["count"] for r in words.groupBy("sought").count().collect()}
    n_items = words.groupBy("item_id").agg(
        F.countDistinct("item_at").alias("n_item"), F.countDistinct(F.when(~F.col("verbatim"), F.col("item_at"))).alias("n_templates")
    )

    # Rows that repeat an id may hold other texts.
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    marked = source.select("doc_id", F.xxhash64("text").alias("version"), marked_words(F.col("text")).alias("marked"))
    marked = marked.select("doc_id", "version", settle_names(F.col("marked")).alias("marked"))
    # Words are columns of their own, so that each window reads computed values.
    marked = marked.withColumns({"plain": plain_words(F.col("marked")), "template": template_words(F.col("marked"))})
    marked = marked.withColumns({f"windows_{n}": _windows(F.col("plain" if n else "template"), n or window) for n in counts})

    def likely(n: int) -> Column:
        """The windows of a text that may be among those sought by `n` words, each with its own
        words; how often a window stands in a text matters for templates alone."""
        known = _bit_map(words.where(F.col("sought") == n).select("hash"), counts[n])
        place = (lambda p: F.lit(0)) if n else (lambda p: p["at"])
        return F.transform(_likely(F.col(f"windows_{n}"), known), lambda p: F.struct(
            F.lit(n).alias("sought"), p["hash"].alias("hash"), place(p).alias("at"), F.slice("marked", p["at"], window).alias("words")
        ))

    found = marked.select("doc_id", "version", F.explode(F.array_distinct(F.concat(*map(likely, counts)))).alias("found"))
    hits = found.select("doc_id", "version", "found.*").join(words, ["sought", "hash"])
    same = plain_words(F.slice("words", F.lit(1), F.col("length"))) == plain_words(F.col("item_words"))
    hits = stored(hits.where(~F.col("verbatim") | same).select("doc_id", "version", "item_id", "item_at", "at", "words", "item_words", "verbatim"), "benchmark-hits")

    # An occurrence is what lies at the same distance from its place in the item.
    occurrence = ["doc_id", "version", "item_id", "distance"]
    alike = hits.where(~F.col("verbatim")).withColumn("distance", F.col("at") - F.col("item_at"))
    pairs = F.filter(F.transform(F.arrays_zip("item_words", "words"), lambda s, i: F.struct((F.col("item_at") + i).alias("place"), s["item_words"].alias("own"), s["words"].alias("other"))), lambda s: s["own"].rlike(f"^[{_NAME}-{_UNIT}]"))
    slots = alike.select(*occurrence, F.explode(pairs).alias("slot")).distinct()
    # What a name of the item stands for most often in the occurrence.
    times = F.count("*").over(Window.partitionBy(*occurrence, "own", "other"))
    usual = F.max(F.struct("n", "other")).over(Window.partitionBy(*occurrence, "own"))
    slots = slots.select(*occurrence, "slot.*").withColumn("n", times).withColumn("usual", usual)
    other = F.col("own").startswith(_NAME) & (F.col("other") != F.col("usual.other"))
    judged = slots.groupBy(*occurrence).agg(F.collect_set(F.when(other, F.col("place"))).alias("odd"), F.max(F.col("own") != F.col("other")).alias("reworded"))
    own = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"j.{c}")) for c in occurrence])
    alike = alike.alias("a").join(judged.alias("j"), own, "left")
    alike = alike.where(~F.coalesce(F.exists("odd", lambda p: p.between(F.col("item_at"), F.col("item_at") + window - 1)), F.lit(False)))
    alike = alike.select("a.doc_id", "a.item_id", "item_at", F.lit(True).alias("alike"), F.coalesce("j.reworded", F.lit(False)).alias("reworded"))
    exact = hits.where("verbatim").select("doc_id", "item_id", "item_at", F.lit(False).alias("alike"), F.lit(False).alias("reworded"))
    leaks = alike.union(exact).groupBy("doc_id", "item_id").agg(
        F.countDistinct("item_at").alias("n_windows"), F.countDistinct(F.when(F.col("alike"), F.col("item_at"))).alias("n_alike"), F.max("reworded").alias("reworded")
    )
    # With other values only the windows that are compared as templates can be found.
    enough = lambda found, of: (F.col(of) > 0) & (F.col(found) >= F.least(of, F.lit(least_windows)))
    leaks = leaks.join(n_items, "item_id").where(enough("n_windows", "n_item") | enough("n_alike", "n_templates"))
    return leaks.select("doc_id", "item_id", "n_windows", (F.col("n_windows") / F.col("n_item")).alias("share"), "reworded")
