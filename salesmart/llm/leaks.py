"""Benchmark questions that leaked into a corpus, also with other numbers, names and units.

Texts are rewritten as templates with typed placeholders. Windows of the
benchmark's templates are joined by hash with those of all texts. Where they
match, the values in the placeholders must correspond throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import filled, let

#: Template words of a window; three doublings of one word make it.
WINDOW = 8
#: Windows with fewer words besides placeholders match only word for word.
LITERAL = 4
#: Questions without a whole window match only word for word; those with fewer words than this only where they are the whole text.
SHORTEST = 4
#: Matching words in a row that make a leak; a shorter question must match as a whole.
ENOUGH = 13
#: Benchmark windows up to this number are broadcast, some tens of megabytes at most.
BROADCAST_ROWS = 500_000

UNITS = (
    "kg lb lbs oz mg km cm mm mph kmh mile miles metre metres meter meters foot feet inch inches yard yards gram grams "
    "kilogram kilograms pound pounds ounce ounces litre litres liter liters gallon gallons second seconds minute minutes "
    "hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degrees"
).split()
#: Capitalised words that open sentences and name nobody.
OPENERS = (
    "A An And Are As At But By Can Did Do Does Each Find For From Had Has Have He Her His How I If In Is It Its Let No Not Of "
    "On One Or She So That The Their Then There These They This Those To Was We Were What When Where Which While Who Why With You"
).split()
CAPITAL_UNITS = [u.upper() for u in UNITS]
NUMBER, UNIT, NAME = "0", "1", "2"


def tokens(text: Column) -> Column:
    """Words without punctuation; points and commas stay within numbers."""
    plain = F.regexp_replace(text, r"[[\p{P}\p{S}\x09-\x0D]&&[^.,]]|[.,](?!\d)", " ")
    return F.array_remove(F.split(plain, " "), "")


def kind(word: Column) -> Column:
    """NUMBER, UNIT or NAME for a word that a placeholder stands for, else null."""
    named = (word < "[") & (F.substring(word, 2, 1) >= "a") & ~word.isin(OPENERS)
    return F.when(word < ":", NUMBER).when(named, NAME).when(word.isin(UNITS + CAPITAL_UNITS), UNIT)


def _starts(parts: Column) -> Column:
    """What each template word is (``kind``) and where it begins (``at``).

    Names in a row share one placeholder, and so do numbers: another value may have more or fewer words.
    """

    def first_words(kinds: Column) -> Column:
        def begins(k: Column, i: Column) -> Column:
            return F.when(~(k.isin(NUMBER, NAME) & k.eqNullSafe(F.get(kinds, i - 1))), F.struct(k.alias("kind"), i.alias("at")))

        return F.array_compact(F.transform(kinds, begins))

    return let(F.transform(parts, lambda w: F.coalesce(kind(w), F.lower(w))), first_words)


def values(parts: Column) -> Column:
    """What each template word stands for: a word, or all words of a name or number."""

    def joined(parts: Column) -> Column:
        def value(starts: Column) -> Column:
            def words(s: Column, i: Column) -> Column:
                end = F.coalesce(F.get(starts, i + 1)["at"], F.size(parts))
                return F.array_join(F.slice(parts, s["at"] + 1, end - s["at"]), " ")

            return F.transform(starts, words)

        return let(_starts(parts), value)

    return let(parts, joined)


def _words(item: Column) -> Column:
    """The single words of some values."""
    return F.split(F.array_join(item, " "), " ")


def n_words(found: Column) -> Column:
    """How many words some values have."""
    return F.size(_words(found))


def template_windows(parts: Column) -> Column:
    """A hash for the window that begins at each template word; null where the text ends within it.

    Windows with fewer than LITERAL words besides placeholders would match anything alike, so theirs are hashes of the text's own words in lower case.
    """

    def double(step: int) -> Callable[[Column], Column]:
        """Hashes of sequences twice as long. The lowest four bits count words that are no placeholders."""

        def joined(hashes: Column) -> Column:
            def pair(h: Column, i: Column) -> Column:
                after = F.get(hashes, i + step)
                return F.xxhash64(h, after).bitwiseAND(-16) + h.bitwiseAND(15) + after.bitwiseAND(15)

            return F.transform(hashes, pair)

        return joined

    def hashed(parts: Column, starts: Column) -> Column:
        def own_words(i: Column) -> Column:
            """From the last word of the first value to the first word of the last: what stands next to a copy may join its outer values."""
            first, last = F.get(starts, i + 1)["at"], F.get(starts, i + WINDOW - 1)["at"]
            return F.xxhash64(F.transform(F.slice(parts, first, last - first + 2), F.lower))

        def word(s: Column) -> Column:
            return F.xxhash64(s["kind"]).bitwiseAND(-16) + F.when(s["kind"].isin(NUMBER, UNIT, NAME), 0).otherwise(1)

        single = F.transform(starts, word)
        return F.transform(
            let(let(let(single, double(1)), double(2)), double(4)),
            lambda h, i: F.when(h.bitwiseAND(15) >= LITERAL, h).when(h.isNotNull(), own_words(i)),
        )

    return let(parts, lambda p: let(_starts(p), lambda s: hashed(p, s)))


def _short_copies(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Texts that hold a short item word for word, or None without such items."""
    items = items.select("item_id", _words(F.transform("item", F.lower)).alias("item")).filter("item[0] <> ''")
    sizes = sorted(r[0] for r in items.select(F.size("item")).distinct().collect())
    if not sizes:
        return None
    index = items.groupBy(F.xxhash64("item").alias("h")).agg(F.min("item_id").alias("item_id"), F.first(F.size("item")).alias("matched"))

    def sequences(parts: Column) -> Column:
        within = [n for n in sizes if n >= SHORTEST]
        inside = F.transform(parts, lambda w, i: F.array(*[F.xxhash64(F.slice(parts, i + 1, n)) for n in within]))
        whole = F.when(F.size(parts) < SHORTEST, F.array(F.xxhash64(parts))).otherwise(F.array().cast("array<bigint>"))
        return F.concat(F.flatten(inside), whole) if within else whole

    found = texts.select("row", "doc_id", F.explode(let(tokens(F.lower("text")), sequences)).alias("h")).join(index, "h")
    exact = F.struct(F.lit(True).alias("agree"), F.lit(True).alias("same"))
    return found.select("row", "item_id", "doc_id", "matched", exact.alias("values"))


def _distinct_items(items: DataFrame) -> DataFrame:
    """One item, that with the smallest id, of those with equal windows whose values recur at the same places."""
    recurring = F.transform("item", lambda w: F.when(kind(w).isNull(), 0).otherwise(F.array_position("item", w)))
    first = F.min(F.struct(F.col("item_id").isNull(), "item_id", "item")).alias("of")
    return items.groupBy(F.xxhash64(template_windows(_words(F.col("item"))), recurring).alias("key")).agg(first).select("key", "of.item_id", "of.item")


def find_leaks(
    df: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where a text holds a benchmark item or a long part of it.

    ``matched`` is how many words in a row match, and ``same_values`` tells if
    the placeholders hold the same values too. Items that differ in nothing but
    the placeholders' values are reported once, by the smallest id; those that
    share only parts are all looked for. Items that are short or hold little but
    placeholders match word for word; those of fewer than SHORTEST words can't be
    told from chance within a text and match only texts that hold nothing else.
    Texts all in lower or upper case match too; names are plain words there.
    Rows with a null text match nothing; rows and items without an id are
    reported with a null id.
    """
    written = benchmark.select(F.col(item_id).alias("item_id"), filled(item_text).alias("text"), F.lit(True).alias("as_is"))
    written = written.unionByName(written.select("item_id", F.lower("text").alias("text"), F.lit(False).alias("as_is")))
    items = written.select("item_id", "as_is", values(tokens(F.col("text"))).alias("item"))
    short, items = items.filter("as_is").filter(F.size("item") < WINDOW), _distinct_items(items.filter(F.size("item") >= WINDOW))
    # So many windows of an item must match at least, however many words its values have.
    enough = F.least(F.lit(ENOUGH), n_words(F.col("item")))
    need = F.greatest(enough - (n_words(F.col("item")) - F.size("item")) - WINDOW + 1, F.lit(1))
    entries = (
        items.select("key", "item", need.alias("need"), F.posexplode(template_windows(_words(F.col("item")))).alias("at", "h"))
        .filter("h is not null")
        .select("h", "key", "at", "need", F.size("item").alias("size"))
    )
    extent = entries.agg(F.count("*").alias("n"), F.coalesce(F.max("size"), F.lit(0)).alias("longest")).first()
    index = entries.groupBy("h").agg(F.min("need").alias("need"))
    entries = entries.select("h", "key", "at")
    if extent["n"] <= BROADCAST_ROWS:
        index, entries = F.broadcast(index), F.broadcast(entries)
    texts = df.select(F.col(doc_id).alias("doc_id"), filled(text).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    # Stock phrases stand in many items. Only where enough windows lie within an item's length are they traced to all of these.
    near = Window.partitionBy("row").orderBy("place").rangeBetween(-extent["longest"], extent["longest"])
    hits = (
        texts.select("row", F.posexplode(template_windows(tokens(F.col("text")))).alias("place", "h"))
        .join(index, "h")
        .withColumns({"near": F.count("*").over(near), "least": F.min("need").over(near)})
        .filter("near >= least")
        .join(entries, "h")
        .groupBy("row", "key", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.countDistinct("at").alias("n"))
    )
    # Windows of one alignment overlap; all but a few of those between the first and the last must match.
    length = F.col("last") - F.col("first") + WINDOW
    more = n_words(F.slice("item", F.col("first") + 1, length)) - length
    hits = hits.join(items, "key").withColumn("matched", F.least(length, F.col("n") + WINDOW - 1) + more)
    hits = hits.filter(F.col("matched") >= enough)
    verdict = let(values(tokens(F.col("text"))), lambda ours: let(_pairs(ours, length), _compare))
    found = texts.join(hits, "row").select("row", "item_id", "doc_id", "matched", verdict.alias("values"))
    copies = _short_copies(texts, short)
    return (
        (found if copies is None else found.unionByName(copies))
        .groupBy("row", "item_id")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max(F.when(F.col("values.agree"), F.col("matched"))).alias("matched"),
            F.max(F.col("values.same")).alias("same_values"),
        )
        .filter("matched is not null")
        .select("doc_id", "item_id", "matched", "same_values")
    )


def _pairs(found: Column, length: Column) -> Column:
    """What the placeholders of an aligned stretch stand for in the item and in the text.

    A name or number of the text that stands just before or after the stretch is part of its first or last value.
    """
    ours = F.slice(found, F.col("first") + F.col("shift") + 1, length)
    both = F.zip_with(F.slice("item", F.col("first") + 1, length), ours, lambda a, b: F.struct(a.alias("theirs"), b.alias("ours")))

    def trimmed(p: Column, i: Column) -> Column:
        longer = ((i == 0) & p["ours"].endswith(F.concat(F.lit(" "), p["theirs"]))) | (
            (i == length - 1) & p["ours"].startswith(F.concat(p["theirs"], F.lit(" ")))
        )
        ours = F.when(longer, p["theirs"]).otherwise(p["ours"])
        return F.struct(p["theirs"].alias("theirs"), ours.alias("ours"), ((i == 0) | (i == length - 1)).alias("edge"))

    def folded(p: Column) -> Column:
        return F.struct(F.lower(p["theirs"]).alias("theirs"), F.lower(p["ours"]).alias("ours"), p["edge"].alias("edge"))

    return F.transform(F.filter(F.transform(both, trimmed), lambda p: kind(p["theirs"]) == kind(p["ours"])), folded)


def _compare(pairs: Column) -> Column:
    """If each value of the item stands for one value of the text, bar one slip in five; and if they are the same.

    Other values at the edges may hold words from outside, so they don't count as slips.
    """
    sure = F.filter(pairs, lambda p: ~p["edge"] | (p["theirs"] == p["ours"]))
    sure = F.transform(sure, lambda p: F.struct(p["theirs"].alias("theirs"), p["ours"].alias("ours")))
    n_values = F.size(F.array_distinct(F.transform(sure, lambda p: p["theirs"])))
    agree = 5 * (F.size(F.array_distinct(sure)) - n_values) <= F.size(sure)
    return F.struct(agree.alias("agree"), F.forall(pairs, lambda p: p["theirs"] == p["ours"]).alias("same"))
