"""I-Match fingerprints: hashes of a document's mid-frequency terms under randomised subsets of the lexicon.

The lexicon holds the terms whose share of documents lies in a band. It is split at random into subsets, and
each signature hashes the sorted terms that a document has in one subset. An edit changes the signatures of the
subsets it touches and leaves the others. The lexicon is split more finely for documents with more terms, so
that a subset holds about one of them at any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlake.llm.rows import materialise, text_hash

#: Lowest and highest share of documents that a lexicon term is in. The lowest bounds the lexicon: it cannot hold
#: more terms than a document has on average, divided by this share.
BAND = (0.0005, 0.1)
#: Signatures of a fingerprint at each of its two levels of splitting.
SIGNATURES = 32
#: Ids in one group when each document is set beside the next.
GROUP = 4_096


def words(text: Column) -> Column:
    """Distinct lower-case words of a text."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Hashes (``term``) of the words in the band, counted over all documents, and of the empty word, which every text has."""
    n = docs.count()
    counts = docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy(F.hash("word").alias("term")).count()
    inside = counts.where((F.col("count") >= max(2, band[0] * n)) & (F.col("count") <= max(2, band[1] * n))).select("term")
    empty = docs.sparkSession.range(1).select(F.hash(F.lit("")).alias("term"))
    return materialise(inside.union(empty).distinct(), "lexicon")


def _signatures(level: str) -> Column:
    """One hash per subset of the sorted terms in it, at a level of ``2 ** level`` subsets; zero where it has none."""
    return F.expr(
        f"transform(sequence(0, {SIGNATURES - 1}), k -> "
        f"if(exists(terms, t -> pmod(t, shiftleft(1L, {level})) = k), "
        f"hash(filter(terms, t -> pmod(t, shiftleft(1L, {level})) = k)), 0))"
    )


def fingerprints(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Fingerprints of ``text``: the other columns, with ``level``, ``coarse`` and ``fine`` signatures, and ``fingerprint`` as text."""
    keys = [c for c in texts.columns if c != "text"]
    found = texts.select(*keys, F.explode(F.array_union(words(F.col("text")), F.array(F.lit("")))).alias("word"))
    found = found.select(*keys, F.hash("word").alias("term")).join(F.broadcast(terms), "term")
    empty = F.hash(F.lit(""))
    sets = found.groupBy(*keys).agg(F.array_sort(F.collect_set(F.when(F.col("term") != empty, F.col("term")))).alias("terms"))
    sets = sets.withColumn("level", F.expr("cast(ceil(log2(greatest(size(terms), 1))) as int)"))
    # Only terms in the kept subsets of the coarser level can be in those of the finer one.
    sets = sets.withColumn("terms", F.expr(f"filter(terms, t -> pmod(t, shiftleft(1L, level)) < {SIGNATURES})"))
    signed = sets.withColumn("coarse", _signatures("level")).withColumn("fine", _signatures("level + 1")).drop("terms")
    text = F.concat_ws("-", F.hex("level"), *[F.array_join(F.transform(c, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")), "") for c in ("coarse", "fine")])
    return signed.withColumn("fingerprint", F.lower(text))


def likeness(a: str, b: str) -> Column:
    """Share of equal signatures among those that either of two fingerprints (structs) has, at a level both have."""
    left = f"case when {a}.level <= {b}.level then {a}.fine else {a}.coarse end"
    right = f"case when {b}.level <= {a}.level then {b}.fine else {b}.coarse end"
    pairs = f"zip_with({left}, {right}, (x, y) -> if(x = 0 and y = 0, null, x = y))"
    either, equal = F.expr(f"size(filter({pairs}, p -> p is not null))"), F.expr(f"size(filter({pairs}, p -> p))")
    return F.when(F.expr(f"{a}.fingerprint = {b}.fingerprint"), 1.0).when(F.expr(f"abs({a}.level - {b}.level) > 1") | (either == 0), 0.0).otherwise(equal / either)


def with_next(docs: DataFrame) -> DataFrame:
    """Each document with the next one in descending order of id, after the last the first: ``next_id``, ``next_key``, ``next_text``.

    Ids are dealt into groups of neighbours. The last document of a group is also sent to the group that
    comes before it, so no task sees more than one group's texts. Rows that repeat both the id and the text
    become one, with their number in ``copies``.
    """
    ids = docs.select("doc_id", "text_hash", "text", F.coalesce(F.expr(f"doc_id div {GROUP}"), F.lit(-(1 << 60))).alias("group"))
    tops = ids.groupBy("group").agg(F.max(F.struct("doc_id", "text_hash")).alias("top"))
    order = Window.orderBy("group")  # one row per group of ids
    guests = tops.select("top", F.coalesce(F.lead("group").over(order), F.min("group").over(Window.partitionBy())).alias("guest_of"))
    guests = materialise(guests.select(F.col("top.doc_id").alias("top_id"), F.col("top.text_hash").alias("top_key"), "guest_of"), "group-ends")
    sent = ids.join(guests, F.col("doc_id").eqNullSafe(F.col("top_id")) & (F.col("text_hash") == F.col("top_key")), "left")
    places = F.array(F.struct(F.col("group").alias("at"), F.lit(False).alias("guest")), F.struct(F.col("guest_of").alias("at"), F.lit(True).alias("guest")))
    sent = sent.select("doc_id", "text_hash", "text", F.explode(places).alias("place")).where("place.at is not null")
    beside = Window.partitionBy("place.at").orderBy("place.guest", F.desc_nulls_last("doc_id"), "text_hash")
    following = {"next_id": "doc_id", "next_key": "text_hash", "next_text": "text", "next_guest": "place.guest"}
    # Copies share a rank, and the last of them has the next document beside it.
    copies = (F.row_number().over(beside) - F.rank().over(beside) + 1).alias("copies")
    set_beside = sent.select("doc_id", "text_hash", "text", "place", copies, *[F.lead(c).over(beside).alias(n) for n, c in following.items()])
    more_copies = "not next_guest and next_id <=> doc_id and next_key = text_hash"
    return set_beside.where(f"not place.guest and not coalesce({more_copies}, false)").drop("next_guest")


def compare_with_edits(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare both and the next document's.

    The edited copy has its last third of characters replaced by as many first ones of the next document in
    descending order of id. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (0 to 1). NULL text counts as empty, and equal texts have equal
    fingerprints. Repeated rows give the same result as often; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_hash", text_hash())
    terms = lexicon(docs, band)
    third = F.expr("length(text) div 3")
    edited = F.expr("concat(substring(text, 1, length(text) - length(text) div 3), substring(next_text, 1, length(text) div 3))")
    pairs = with_next(docs).withColumn("edited", F.when(third > 0, edited).otherwise(F.col("text")))
    keys = ["doc_id", "text_hash", "next_id", "next_key", "copies"]
    both = F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.lit(None).cast("binary").alias("sha"), F.col("text").alias("text")), F.struct(F.lit(True).alias("is_edited"), F.unhex(F.sha2("edited", 256)).alias("sha"), F.col("edited").alias("text"))))
    texts = pairs.select(*keys, F.length("text").cast("long").alias("n_chars"), both.alias("version")).select(*keys, "n_chars", "version.*")
    signed = materialise(fingerprints(texts, terms), "term-fingerprints")
    mark = F.struct("level", "coarse", "fine", "fingerprint")
    own = signed.where("not is_edited").select(*keys, "n_chars", mark.alias("own"))
    changed = signed.where("is_edited").select("doc_id", "text_hash", "sha", mark.alias("changed"))
    after = signed.where("not is_edited").select(F.col("doc_id").alias("after_id"), F.col("text_hash").alias("after_key"), mark.alias("after"))
    same = lambda a, b: F.col(a[0]).eqNullSafe(F.col(b[0])) & (F.col(a[1]) == F.col(b[1]))
    changed = changed.withColumnsRenamed({"doc_id": "changed_id", "text_hash": "changed_key"})
    joined = own.join(changed, same(("doc_id", "text_hash"), ("changed_id", "changed_key"))).join(after, same(("next_id", "next_key"), ("after_id", "after_key")), "left")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id",
        "n_chars",
        F.lower(F.hex("sha")).alias("edited_sha256"),
        F.col("own.fingerprint").alias("fingerprint"),
        F.col("changed.fingerprint").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        F.coalesce(likeness("own", "after"), F.lit(0.0)).alias("near_next"),
    )
