"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a question asked again
with other values keeps its template. Windows of template words are
hash-joined with those of the benchmark. Where windows match, the values in
their slots are compared: a copy with new values mostly puts the same new
value wherever the benchmark repeats an old one. This only decides where few
other words are the same. Items that are too short for windows, or hold hardly
anything but values, are searched for word by word as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.storage import stored

#: Units that may follow a number, as a separate word or joined to it.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hours minutes seconds days weeks months years "
    "meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres percent dollars euros cents mph kph "
    "°c °f % $ € £"
)
#: The filter of benchmark keys has at most 2 to this power rows, some 50 bytes each where it is broadcast.
FILTER_BITS = 20
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
#: Scripts without spaces between words; each of their characters counts as a word.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
#: A number, a character of an unspaced script, a run of letters, or a symbol that isn't a sentence mark or quote.
LITERAL_WORD = rf"\p{{N}}+(?:[.,:/]\p{{N}}+)*|[{UNSPACED}]|[\p{{L}}\p{{M}}&&[^{UNSPACED}]]+|[^\s\p{{L}}\p{{M}}\p{{N}}.,;:!?'\"()\[\]_*\p{{Pi}}\p{{Pf}}\p{{Ps}}\p{{Pe}}。、，？！：；]"


def template_words(text: Column) -> Column:
    """Canonical words of a text whose words stand one space apart, one for each of them.

    A capitalised word that doesn't start a sentence is a name. Other words are
    lower-cased and lose their punctuation.
    """
    units = "|".join(sorted((u.replace("$", r"\$") for u in UNITS.split()), key=len, reverse=True))
    name = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;:)] )\p{Lu}\p{Ll}+(?![\p{L}\p{N}])", NAME)
    number = F.regexp_replace(F.lower(name), rf"(?<![\p{{L}}\p{{N}}])[$€£]?\d[\d.,]*(?:(\s?)(?:{units})(?![\p{{L}}\p{{N}}]))", f"{NUMBER}$1{UNIT}")
    number = F.regexp_replace(number, r"(?<![\p{L}\p{N}])[$€£]?\d[\d.,:/]*(?![\p{L}\p{N}])", NUMBER)
    return F.split(F.regexp_replace(number, r"[^\p{L}\p{N}<> ]+", ""), " ")


def slot_value(word: Column) -> Column:
    """A word without case and outer punctuation, as slots are compared."""
    return F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def template_windows(rows: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """One row per window of ``words`` template words: ``id``, ``start``, ``key`` and the arrays they stand in."""
    text = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"\s+", " "))
    split = rows.select(F.col(id_col).alias("id"), text.alias("text")).select("id", F.split("text", " ").alias("raw"), template_words(F.col("text")).alias("template"))
    # get() and a hash of single elements stay inside generated code; no window is copied before it matches.
    starts = F.explode(F.sequence(F.lit(0), F.size("template") - words))
    key = F.xxhash64(*[F.get("template", F.col("start") + i) for i in range(words)])
    return split.where(F.size("template") >= words).withColumn("start", starts).withColumn("key", key)


def with_known_keys(windows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``windows`` whose ``key`` is among those of ``known``, and few others.

    A Bloom filter of the known keys is broadcast, whose size is bounded
    however many there are: the first bits of a key choose a row, and three
    groups of its last bits choose bits of that row. So only rows that are
    likely to match are shuffled by their key afterwards.
    """
    row = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("key", 6 * i).bitwiseAND(63).cast("int")) for i in range(3)]
    marked = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    filled = known.groupBy(row.alias("filter_row")).agg(F.bit_or(marked).alias("filter_bits"))
    return windows.join(F.broadcast(filled), row == F.col("filter_row")).where(F.col("filter_bits").bitwiseAND(marked) == marked)


def literal_words(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``literal``: the lower-case words of a text, each with the number of the spaced word it stands in."""
    spaced = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+", " ")), " ")
    parts = F.transform(spaced, lambda word, at: F.transform(F.regexp_extract_all(word, F.lit(LITERAL_WORD), F.lit(0)), lambda part: F.struct(part.alias("word"), at.alias("at"))))
    return rows.select(F.col(id_col).alias("id"), F.flatten(parts).alias("literal"))


def whole_items(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame | None:
    """Places where all literal words of an item stand in a row; None without items.

    ``items`` has ``id`` and ``literal``. An item is cut into pieces of
    ``words`` words, the last of which may overlap the one before; shorter items
    are one piece. Pieces are hash-joined, and all of an item's have to stand at
    one offset.
    """
    size = F.size("literal")
    items = items.where(size > 0).select(F.col("id").alias("item"), F.col("literal.word").alias("literal")).distinct()
    items = items.withColumns({"version": F.xxhash64("literal"), "length": F.least(size, F.lit(words))})
    items = items.withColumn("starts", F.array_union(F.sequence(F.lit(0), size - F.col("length"), F.lit(words)), F.array(size - F.col("length"))))
    items = items.withColumns({"item_start": F.explode("starts"), "pieces": F.size("starts")})
    pieces = stored(items.select("item", "version", "pieces", "length", "item_start", F.slice("literal", F.col("item_start") + 1, F.col("length")).alias("piece")))
    lengths = sorted(row["length"] for row in pieces.select("length").distinct().collect())
    if not lengths:
        return None

    def key(literal: str, start: Column, length: int) -> Column:
        return F.xxhash64(F.lit(length), *[F.get(literal, start + i) for i in range(length)])

    pieces = pieces.withColumn("key", F.coalesce(*[F.when(F.col("length") == n, key("piece", F.lit(0), n)) for n in lengths]))
    split = literal_words(docs, id_col, text_col).select("id", F.col("literal.word").alias("literal"), F.col("literal.at").alias("at")).where(F.size("literal") >= lengths[0])
    starts = split.withColumn("start", F.explode(F.sequence(F.lit(0), F.size("literal") - lengths[0])))
    keys = starts.withColumn("key", F.explode(F.array(*[key("literal", F.col("start"), n) for n in lengths])))
    likely = with_known_keys(keys, pieces).select("id", "start", "key", F.get("at", F.col("start")).alias("at"), F.slice("literal", F.col("start") + 1, words).alias("found"))
    found = likely.join(pieces, "key").where(F.slice("found", F.lit(1), F.col("length")) == F.col("piece"))
    places = found.groupBy("id", "item", "version", "pieces", (F.col("start") - F.col("item_start")).alias("first"))
    whole = places.agg(F.collect_set("item_start").alias("hits"), F.min("at").alias("at")).where(F.size("hits") == F.col("pieces"))
    return whole.groupBy("id", "item").agg(F.min("at").alias("offset"))


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 8,
    least_share: float = 0.5,
) -> DataFrame:
    """Find documents that hold a benchmark item, also with other numbers, names or units.

    A document leaks an item if at least ``least_share`` of the item's windows
    stand in it at one offset. Where less than ``least_share`` of the item's
    words are unchanged there, windows don't count if they hold a value that is
    repeated in the item and has become several values in the document. Returns
    one row per such pair: ``id_col``, ``item_col``, ``start`` (word in the
    document at which the item would start), ``share``, ``slots`` and
    ``changed_slots``.

    Null and empty texts hold nothing. Windows with more placeholders than other
    words don't count. An item with fewer than two windows that count is also
    found where all its words stand in a row, whatever their case and
    punctuation, with a share of 1; so an item of one common word is found
    wherever that word stands. Repeated rows of either table give one pair.
    Empty tables give no rows; other columns are ignored.
    """
    placeholder = [F.get("template", F.col("start") + i).isin(NUMBER, UNIT, NAME).cast("int") for i in range(words)]
    item_windows = (
        template_windows(benchmark, item_col, item_text_col, words)
        .where(sum(placeholder) <= words // 2)
        .select(
            "key", F.col("id").alias("item"), F.col("start").alias("item_start"),
            F.slice("template", F.col("start") + 1, words).alias("item_template"), F.slice("raw", F.col("start") + 1, words).alias("item_raw"),
            F.size("template").alias("item_words"),
        )
    )
    # An item's first word starts a sentence, but may look like a name where the item stands inside one.
    first = F.get("item_template", F.lit(0))
    as_name = F.concat(F.array(F.lit(NAME)), F.slice("item_template", 2, words - 1))
    inside = item_windows.where((F.col("item_start") == 0) & ~first.isin(NUMBER, UNIT, NAME) & F.get("item_raw", F.lit(0)).rlike(r"^\p{Lu}\p{Ll}+(?![\p{L}\p{N}])"))
    inside = inside.withColumn("item_template", as_name).withColumn("key", F.xxhash64(*[F.get("item_template", F.lit(i)) for i in range(words)]))
    item_windows = stored(item_windows.unionByName(inside))
    windows_of = item_windows.groupBy(F.col("item").alias("of")).agg(F.countDistinct("item_start").alias("windows"), F.max("item_words").alias("item_words"))
    likely = with_known_keys(template_windows(docs, id_col, text_col, words), item_windows)
    # From here on a window has its own few words, never those of its whole document.
    likely = likely.select("id", "start", "key", *[F.slice(c, F.col("start") + 1, words).alias(c) for c in ("template", "raw")])
    found = stored(
        likely.join(item_windows, "key")
        .where(F.col("template") == F.col("item_template"))
        .select("id", "item", (F.col("start") - F.col("item_start")).alias("offset"), "item_start", "item_template", "item_raw", "raw")
        .dropDuplicates(["id", "item", "offset", "item_start"])
    )

    # Slots of neighbouring windows overlap; each is one word of the item.
    place = ["id", "item", "offset"]
    slots = found.select(*place, "item_start", F.posexplode(F.arrays_zip("item_template", "item_raw", "raw"))).where(F.col("col.item_template").isin(NUMBER, UNIT, NAME))
    slots = slots.groupBy(*place, (F.col("item_start") + F.col("pos")).alias("slot")).agg(F.min(slot_value(F.col("col.item_raw"))).alias("old"), F.min(slot_value(F.col("col.raw"))).alias("new"))
    values = slots.groupBy(*place, "old").agg(F.countDistinct("new").alias("readings"), F.collect_set("slot").alias("at"), F.sum((F.col("old") != F.col("new")).cast("long")).alias("changed"))
    values = values.groupBy(*place).agg(F.sum(F.size("at")).alias("slots"), F.sum("changed").alias("changed_slots"), F.flatten(F.collect_list(F.when(F.col("readings") > 1, F.col("at")))).alias("conflicts"))

    places = found.groupBy(*place).agg(F.collect_set("item_start").alias("hits")).join(values, place, "left").join(windows_of, F.col("item") == F.col("of"))
    matched = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda start: F.sequence(start, start + words - 1)))))
    unchanged = (matched - F.coalesce("changed_slots", F.lit(0))) / F.col("item_words")
    in_conflict = F.flatten(F.transform(F.coalesce("conflicts", F.array().cast("array<int>")), lambda slot: F.sequence(slot - words + 1, slot)))
    counted = F.when(unchanged >= least_share, F.size("hits")).otherwise(F.size(F.array_except("hits", in_conflict)))
    shares = places.withColumn("share", counted / F.col("windows")).where(F.col("share") >= least_share)
    shares = shares.select("id", "item", "offset", "share", F.coalesce("slots", F.lit(0)).alias("slots"), F.coalesce("changed_slots", F.lit(0)).alias("changed"))

    searched = windows_of.where("windows > 1").select("of")
    rest = literal_words(benchmark, item_col, item_text_col).join(searched, F.col("id") == F.col("of"), "left_anti")
    if (whole := whole_items(docs, rest, id_col, text_col, words)) is not None:
        shares = shares.unionByName(whole.select("id", "item", "offset", F.lit(1.0).alias("share"), F.lit(0).alias("slots"), F.lit(0).alias("changed")))
    best = shares.groupBy("id", "item").agg(F.max(F.struct("share", (-F.col("offset")).alias("first"), "slots", "changed")).alias("best"))
    return best.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.first")).alias("start"),
        F.col("best.share").alias("share"), F.col("best.slots").alias("slots"), F.col("best.changed").alias("changed_slots"),
    )
