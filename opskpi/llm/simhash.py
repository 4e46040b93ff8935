"""Document fingerprints by SimHash, and a search for fingerprints within a Hamming radius.

Runs of two and of three words vote with their hashes, as often as they occur: for each bit, a run
counts for 1 or for 0, and the majority decides. Texts that share most of their terms so share most bits,
wherever they differ. The search files each fingerprint in one table for every block of its bits; two
fingerprints that differ in `radius` bits agree in one of `radius` + 1 blocks, so they meet in a table.

Only SQL functions are used. Terms are added up inside the task that reads the text, and what is
shuffled is one row of sums for each text. Equal fingerprints are counted before the search.

Odd input: a null text is read as empty; a text without words has a fingerprint of zeros; repeated
rows each get their own result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm.ordering import number_rows

BITS = 128
GAP = r"[ \t-\r]+"
EIGHT_LANES = 0x0101010101010101  # one bit in each byte of a long: eight counters in one sum
TWO_LANES = 0x000000FF000000FF    # two of these counters, with room to add up
RUN = 63     # words whose two votes each fit into a signed byte
CHUNK = 256  # fingerprints of a table's entry that are compared in one row


def _either_half(name: str) -> Column:
    """64 bits, each set if more than half of all votes are for it; `name`k counts bits k and k + 32."""
    bits = F.lit(0).cast("long")
    for k in range(32):
        both = F.col(f"{name}{k}")
        for place, ones in ((k, both.bitwiseAND(F.lit(0xFFFFFFFF))), (k + 32, F.shiftrightunsigned(both, 32))):
            bits = bits.bitwiseOR(F.when(ones > F.col("words"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(
                F.lit(0).cast("long")))
    return F.when(F.col("words") > 0, bits).otherwise(F.lit(0).cast("long")).alias(name)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """`keys`, hi and lo (the fingerprint's halves) and how many rows of `texts` have these keys.

    Every word casts two votes for each bit: the hashes of the two and of the three words that begin
    with it (fewer at the end). Votes are first counted in bytes, for a short run of words, and the
    runs are then added up in wider counters.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), GAP), "")

    def later(n: int) -> Column:
        return F.slice("word", F.lit(n + 1), F.greatest(F.size("word") - n, F.lit(0)))

    cut = texts.select(*keys, words.alias("word"))
    zipped = cut.select(*keys, "word", later(1).alias("second"), later(2).alias("third"))
    placed = zipped.select(*keys, F.posexplode_outer(F.arrays_zip("word", "second", "third")).alias("place", "run")).select(
        *keys, "place", "run.*")
    # Nulls add nothing to a hash, so the last words vote with what is left of their runs.
    hashed = placed.select(
        *keys, "place", "word", *[F.xxhash64(F.lit(half), "word", "second", *third).alias(f"{half}_{2 + len(third)}")
                                  for half in ("hi", "lo") for third in ([], ["third"])])
    lanes = F.lit(EIGHT_LANES)
    in_bytes = [F.sum(F.shiftright(f"{half}_2", k).bitwiseAND(lanes) + F.shiftright(f"{half}_3", k).bitwiseAND(lanes)).alias(f"{half}{k}")
                for half in ("hi", "lo") for k in range(8)]
    runs = hashed.groupBy(*keys, F.floor(F.col("place") / RUN).alias("at")).agg(
        *in_bytes, F.count("word").alias("words"), F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, 1).otherwise(0)).alias("rows"))
    widened = [F.sum(F.shiftright(f"{half}{k}", 8 * step).bitwiseAND(F.lit(TWO_LANES))).alias(f"{half}{k + 8 * step}")
               for half in ("hi", "lo") for k in range(8) for step in range(4)]
    summed = runs.groupBy(*keys).agg(*widened, F.sum("words").alias("words"), F.sum("rows").alias("rows"))
    return summed.select(*keys, _either_half("hi"), _either_half("lo"), "rows")


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Bits in which two fingerprints (hi, lo) differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def as_text(hi: str, lo: str) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(hi), 16, "0"), F.lpad(F.hex(lo), 16, "0")))


def count_within(prints: DataFrame, radius: int = 3) -> DataFrame:
    """hi, lo and `near`: how many other rows of `prints` have a fingerprint at most `radius` bits away.

    An entry with many fingerprints is cut into chunks, and each pair of chunks is compared inside
    one row, so no pair of fingerprints is ever a row of its own. A pair that agrees in several
    blocks counts in the first of their tables.
    """
    distinct = prints.groupBy("hi", "lo").agg(F.count("*").alias("copies"))
    digits = BITS // 4
    edges = [digits * k // (radius + 1) for k in range(radius + 2)]
    blocks = F.array(*[F.substring(as_text("hi", "lo"), a + 1, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)])
    filed = distinct.select(F.struct("hi", "lo", "copies", blocks.alias("blocks")).alias("print")).select(
        "print", F.posexplode("print.blocks").alias("table", "entry"))
    shared = filed.groupBy("table", "entry").agg(F.count("*").alias("n")).filter("n > 1").withColumn("chunks", F.ceil(F.col("n") / CHUNK))
    chunk = F.pmod(F.xxhash64("print.hi", "print.lo"), F.col("chunks")).alias("chunk")
    chunks = filed.join(shared, ["table", "entry"]).groupBy("table", "entry", "chunks", chunk).agg(F.collect_list("print").alias("prints"))
    others = chunks.select("table", "entry", F.col("chunk").alias("other"), F.col("prints").alias("others"))
    pairs = chunks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).join(
        others, ["table", "entry", "other"])

    def near(a: Column, b: Column) -> Column:
        apart = distance((a["hi"], a["lo"]), (b["hi"], b["lo"]))
        first = F.array_position(F.zip_with(a["blocks"], b["blocks"], lambda x, y: x == y), F.lit(True))
        return (apart > 0) & (apart <= radius) & (first == F.col("table") + 1)

    counted = F.transform("prints", lambda a: F.struct(a["hi"].alias("hi"), a["lo"].alias("lo"), F.aggregate(
        "others", F.lit(0).cast("long"), lambda n, b: n + F.when(near(a, b), b["copies"]).otherwise(F.lit(0).cast("long"))).alias("near")))
    others = pairs.select(F.inline(counted)).filter("near > 0").groupBy("hi", "lo").agg(F.sum("near").alias("differing"))
    return distinct.join(others, ["hi", "lo"], "left").select(
        "hi", "lo", (F.col("copies") - 1 + F.coalesce("differing", F.lit(0))).alias("near"))


def edit_documents(docs: DataFrame, folder: str) -> DataFrame:
    """key, doc_id, next_id, text and `edited`: the text with its last quarter replaced by the next one's beginning.

    Rows are laid out by `key`, which holds the id: grouping by it moves no text.

    The next document is that of the next greater id, and the first one after the last; of repeated
    ids, it is the least text. Without an id there is no next document, and the last quarter is only
    dropped. Texts are found by joins on ids, so whole texts are never put in order.
    """
    # A struct is never null, so Spark reads and shuffles the texts alike for both joins, that is once.
    texts = docs.select(F.struct("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    lengths = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.max(F.length(F.coalesce("text", F.lit("")))).alias("n"))
    placed = number_rows(lengths, ["doc_id"], folder)
    total = max(placed.count(), 1)
    before = placed.select(F.col("doc_id").alias("next_id"), F.pmod(F.col("position") - 1, F.lit(total)).alias("position"))
    following = placed.join(before, "position").select(
        F.struct("doc_id").alias("for_key"), F.struct(F.col("next_id").alias("doc_id")).alias("next_key"),
        F.floor(F.col("n") / 4).alias("take"))
    heads = texts.join(following, F.col("key") == F.col("next_key")).groupBy("for_key", "next_key").agg(
        F.min(F.left("text", F.col("take"))).alias("head"))
    quarter = F.floor(F.length("text") / 4)
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left(F.coalesce("head", F.lit("")), quarter))
    return texts.join(heads, F.col("key") == F.col("for_key"), "left").select(
        "key", "key.doc_id", F.col("next_key.doc_id").alias("next_id"), "text", edited.alias("edited"))


def likeness(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Share of equal bits of two fingerprints (hi, lo)."""
    return 1 - distance((F.col(a[0]), F.col(a[1])), (F.col(b[0]), F.col(b[1]))) / BITS
