"""Order MinHash fingerprints: signatures of texts that follow edit distance, in DataFrame functions only.

Plain MinHash sees a text as a set.  Here each component of a signature is a
pair of k-mers in the order in which they stand in the text, so moved passages
change it as edits do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a k-mer.
KMER_WORDS = 2
#: Components of a fingerprint: 2 ** SLOT_BITS.
SLOT_BITS = 6
#: Low bits of a packed k-mer that hold its place in the text, enough for the longest array that Spark can hold; the
#: rest holds its hash.
PLACE_BITS = 28
#: Ranges of ids for each shuffle partition, so that one range is a small part of a task.
RANGES_PER_PARTITION = 4
_WORD_GAP = "[ \\t\\n\\x0B\\f\\r]+"


def _packed_kmers(text: Column) -> Column:
    """Sorted longs, one for each k-mer: its hash above, its place below."""
    words = F.split(F.coalesce(text, F.lit("")), _WORD_GAP)

    def packed(word: Column, place: Column, all_words: Column) -> Column:
        later = [F.get(all_words, place + i) for i in range(1, KMER_WORDS)]
        return F.shiftleft(F.xxhash64(word, *later), PLACE_BITS).bitwiseOR(place.cast("long"))

    # The outer array binds the words to a name, so that they are split once.
    return F.flatten(F.transform(F.array(words), lambda w: F.transform(w, lambda x, i: packed(x, i, w))))


def _numbered(packed: Column) -> Column:
    """Packed k-mers, sorted, with each hash replaced by one of the k-mer and its number among its occurrences."""
    key = lambda x: F.shiftrightunsigned(x, PLACE_BITS)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(PLACE_BITS))])

    def numbered(x: Column, i: Column) -> Column:
        equal = lambda before: F.coalesce(key(F.get(packed, i - before)) == key(x), F.lit(False))
        # Occurrences stand together, so a binary search finds how many precede; most k-mers have none.
        number = F.when(equal(F.lit(1)), F.aggregate(
            steps, F.lit(0), lambda n, step: n + F.when(equal(n + step), step).otherwise(0))).otherwise(0)
        return F.shiftleft(F.xxhash64(key(x), number), PLACE_BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))

    return F.transform(packed, numbered)


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with the fingerprint of ``text`` as ``name``: an array of longs, one for each slot that has a k-mer.

    K-mers are hashed together with their number among equal ones, so each
    repeat counts as a k-mer of its own.  The top bits of the hash deal them to slots;
    each slot selects its two smallest, restores their order in the text and hashes
    the pair, so its value says what stands where relative to what.
    """
    packed, heads = f"{name}_packed", f"{name}_heads"

    def component(head: Column) -> Column:
        first, second = head["first"], head["second"]
        paired = second.isNotNull() & (_slot(first) == _slot(second))
        one, two = F.shiftrightunsigned(first, PLACE_BITS), F.shiftrightunsigned(second, PLACE_BITS)
        places = F.lit((1 << PLACE_BITS) - 1)
        in_order = first.bitwiseAND(places) < second.bitwiseAND(places)
        value = F.when(~paired, F.xxhash64(one)).when(in_order, F.xxhash64(one, two)).otherwise(F.xxhash64(two, one))
        return F.shiftleft(_slot(first), 64 - SLOT_BITS).bitwiseOR(F.shiftrightunsigned(value, SLOT_BITS))

    df = df.withColumn(packed, F.sort_array(_packed_kmers(text)))
    df = df.withColumn(packed, F.sort_array(_numbered(F.col(packed))))
    at = lambda i: F.get(F.col(packed), i)
    starts = F.filter(F.sequence(F.lit(0), F.size(packed) - 1), lambda i: (i == 0) | (_slot(at(i)) != _slot(at(i - 1))))
    df = df.withColumn(heads, F.transform(starts, lambda i: F.struct(at(i).alias("first"), at(i + 1).alias("second"))))
    return df.withColumn(name, F.transform(heads, component)).drop(packed, heads)


def _slot(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - SLOT_BITS)


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two fingerprints agree, of those that either has: 0 to 1."""
    either = F.size(F.array_union(F.transform(a, _slot), F.transform(b, _slot)))
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(either, F.lit(0)), F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 16, "0")), "")


def with_next(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``df`` with ``next_<column>`` of the row that follows by the unique, non-null number ``order``.

    The last row is followed by the first.  Rows are dealt to ranges of about
    equal counts, and the first row of each range goes to the range before it
    as well.  So each row moves once, and a window never spans more than a range.
    """
    ranges = RANGES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = df.agg(F.percentile_approx(order, [i / ranges for i in range(ranges)], 20 * ranges)).first()[0]
    cuts = sorted(set(found or [0]))
    # Binary search: each step adds a power of two to the place if the cut there is not above the number.
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    cut_list = F.array(*[F.lit(c) for c in cuts])
    ranged = df.withColumn("_range", F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, step: at + F.when(
        F.get(cut_list, at + step) <= F.col(order), step).otherwise(0)))
    # At most one row for each range, whatever the input.
    firsts = ranged.groupBy("_range").agg(F.min(order).alias("_first"))
    before = Window.orderBy("_range")
    firsts = firsts.select("_first", F.coalesce(F.lag("_range").over(before), F.max("_range").over(Window.partitionBy()))
                           .alias("_before"))
    dealt = ranged.join(F.broadcast(firsts), F.col(order) == F.col("_first"), "left").withColumn("_guest", F.explode(
        F.when(F.col("_first").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    dealt = dealt.withColumn("_range", F.when(F.col("_guest"), F.col("_before")).otherwise(F.col("_range")))
    follows = Window.partitionBy("_range").orderBy("_guest", order)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(follows) for c in columns}).where(~F.col("_guest"))
            .drop("_range", "_guest", "_first", "_before"))


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all documents and of edited versions of them, and how alike they are.

    The edited text replaces the last half of a text (rounded down) by as many
    first characters of the next document by id, or all it has.  Returns the id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` (hexadecimal
    text, equal for equal texts), ``near_edited`` and ``near_next`` (0 to 1).
    Null texts count as empty; ids must be unique and not null.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = with_next(with_fingerprint(texts, F.col("text"), "mark"), "id", ["text", "mark"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = marked.withColumn("edited", F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)))
    edited = edited.select("id", F.length("text").cast("long").alias("n_chars"), "edited", "mark", "next_mark")
    both = with_fingerprint(edited, F.col("edited"), "edited_mark")
    return both.select(
        F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("mark")).alias("fingerprint"), as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash fingerprints of the whole ``documents`` table, with edited versions."""
    return compare_with_edited(spark.read.parquet(f"{data_dir}/documents.parquet"))
