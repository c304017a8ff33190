"""Phrases whose words belong together, mined exactly from whole corpora.

Shuffling every phrase of a corpus would move several times its size.  By the
Apriori rule a frequent phrase has only frequent parts, so two passes do less:

1. Words are counted exactly, and phrases by their hash in a table of small
   counters, where a phrase can only seem more frequent than it is.
2. Phrases that seem frequent, as do all their parts, are counted exactly: each
   task counts its own, and the sums over all tasks decide.

The table grows with the text up to ``MOST_BITS``.  Beyond that more rare phrases
are counted in the second pass, which costs time and changes no result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count, groupby, islice
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrelay.llm.scratch import shuffle_width
from keyrelay.sources.workspace import materialize

LONGEST, MIN_COUNT, TOP, CONTAINED_PERCENT = 4, 30, 2000, 80
NO_LANG = "und"
#: The table has 2 to this power counters at most; one bit of each is broadcast (128 MB).
MOST_BITS, PHRASES_A_COUNTER = 30, 1
#: Counters are summed in slices of 2 to this power.
SLICE_BITS = 16
#: Phrases that a task counts in its trie before it hands their counts on.
PHRASES_A_TRIE = 500_000
#: A task handles texts of about so many bytes at once, and forgets words after so many.
TEXT_BYTES, WORDS_KEPT, PLACES_KEPT = 2_000_000, 400_000, 3_000_000
#: Counted phrases are shuffled in so many parts of each language.
PHRASE_PARTS = 256
#: Ends of pieces, which phrases do not cross; all become a full stop between spaces.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
STOPS = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))

#: A language and the words of some of its texts.
Texts = Iterator[tuple[str, list[bytes]]]


def _words(batches: Iterator[pd.DataFrame], text_bytes: int) -> Texts:
    """``(lang, words)`` of several texts at a time; ``.`` stands where a piece ends."""
    held: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()

    def split(lang: str) -> tuple[str, list[bytes]]:
        sizes[lang] = 0
        text = b".".join(held.pop(lang) + [b""]).lower().translate(STOPS)
        return lang, text.replace(b".", b" . ").split()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            if text:
                held[lang].append(text.encode())
                sizes[lang] += len(held[lang][-1])
                if sizes[lang] >= text_bytes:
                    yield split(lang)
    for lang in list(held):
        yield split(lang)


def _over_texts(docs: DataFrame, job: Callable, schema: str) -> DataFrame:
    """``job`` over the words of each task's texts; frames without rows are left out."""
    text_bytes = TEXT_BYTES
    return docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), "text").mapInPandas(
        lambda batches: filter(len, job(_words(batches, text_bytes))), schema)


def _numbered(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word's number, and the words by number; 0 is the end of a piece."""
    numbers = defaultdict(count().__next__)
    numbers[b"."]
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    return ids, list(numbers)


def _phrase_hashes(lang: str, names: list[bytes], ids: np.ndarray) -> Iterator[np.ndarray]:
    """For two words and more: the hash of the phrase at each position, 0 if a piece ends in it."""
    seed = xxhash.xxh32_intdigest(lang)
    words = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in names), np.uint64, len(names))[ids]
    words[ids == 0] = 0
    phrase = words
    for size in range(2, LONGEST + 1):
        following = words[size - 1:]
        whole = (phrase[:-1] > 0) & (following > 0)
        phrase = (phrase[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ following
        phrase = (phrase ^ (phrase >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) * whole
        yield phrase


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.uint32)


def _count_words(docs: DataFrame, bits: int) -> DataFrame:
    """``lang, word, n``: counts of words by task; and ``slice, places``: those of phrases.

    ``places`` lists the counters of a slice that a task raises, as 16-bit places and
    then 8-bit counts, which stop at ``MIN_COUNT``.
    """
    words_kept, places_kept = WORDS_KEPT, PLACES_KEPT

    def job(texts: Texts) -> Iterator[pd.DataFrame]:
        known: dict[str, Counter[bytes]] = defaultdict(Counter)
        places: list[np.ndarray] = []

        def word_rows() -> Iterator[pd.DataFrame]:
            for lang, counted in known.items():
                yield pd.DataFrame({"lang": lang, "word": [w.decode() for w in counted],
                                    "n": counted.values(), "slice": None, "places": None})
            known.clear()

        def place_rows() -> Iterator[pd.DataFrame]:
            found, n = np.unique(
                np.concatenate([np.zeros(0, np.uint32), *places]), return_counts=True)
            places.clear()
            slices, starts = np.unique(found >> SLICE_BITS, return_index=True)
            low, n = found.astype("<u2"), np.minimum(n, MIN_COUNT).astype("u1")
            ends = [*starts[1:], len(found)][:len(starts)]
            yield pd.DataFrame({"lang": None, "word": None, "n": None, "slice": slices, "places": [
                low[a:b].tobytes() + n[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]})

        for lang, words in texts:
            ids, names = _numbered(words)
            totals = np.bincount(ids, minlength=1).tolist()
            known[lang].update(dict(zip(names[1:], totals[1:], strict=True)))
            # The longest phrases are judged by their parts alone, which saves a third.
            places += [_places(h[h > 0], bits)
                       for h in islice(_phrase_hashes(lang, names, ids), LONGEST - 2)]
            if sum(map(len, known.values())) > words_kept:
                yield from word_rows()
            if sum(map(len, places)) > places_kept:
                yield from place_rows()
        yield from word_rows()
        yield from place_rows()

    return _over_texts(docs, job, "lang string, word string, n long, slice int, places binary")


def _frequent_places(counted: DataFrame, bits: int) -> np.ndarray:
    """A bit for each counter that reaches ``MIN_COUNT``, packed."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = defaultdict(lambda: np.zeros(1 << SLICE_BITS, np.uint8))
        for batch in batches:
            for number, places in zip(batch["slice"], batch["places"], strict=True):
                split = len(places) // 3 * 2
                at, n = np.frombuffer(places[:split], "<u2"), np.frombuffer(places[split:], "u1")
                counters[number][at] = np.minimum(counters[number][at] + n, MIN_COUNT)
        for number, counter in counters.items():
            yield pd.DataFrame({"slice": [number], "frequent": [
                np.packbits(counter >= MIN_COUNT, bitorder="little").tobytes()]})

    packed = np.zeros((max(1, 1 << bits >> SLICE_BITS), (1 << SLICE_BITS) // 8), np.uint8)
    slices = counted.where("slice is not null").select("slice", "places").repartition(
        shuffle_width(counted), "slice")
    # Written by all tasks at once; the iterator alone would run them one after another.
    found = materialize(slices.mapInPandas(add, "slice int, frequent binary"), "frequent_slices")
    for row in found.toLocalIterator():
        packed[row["slice"]] = np.frombuffer(row["frequent"], np.uint8)
    return packed.ravel()


def _count_phrases(docs: DataFrame, frequent: np.ndarray, bits: int) -> DataFrame:
    """``lang, phrase, f``: exact counts of all phrases that occur ``MIN_COUNT`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    phrases_kept, least = PHRASES_A_TRIE, MIN_COUNT

    def job(texts: Texts) -> Iterator[pd.DataFrame]:
        # By language and beginning of a phrase: the words that end it, with their counts.
        tries: dict[str, dict[bytes, Counter[bytes]]] = defaultdict(lambda: defaultdict(Counter))

        def rows() -> Iterator[pd.DataFrame]:
            # Phrases in one text take a third of the space that rows of their own take.
            for lang, trie in tries.items():
                parts = [[] for _ in range(PHRASE_PARTS)]
                for beginning in sorted(trie):
                    ends = b" ".join(b"%b %d" % end for end in trie[beginning].items())
                    parts[crc32(beginning) % PHRASE_PARTS].append(beginning + b"\t" + ends)
                yield pd.DataFrame({"lang": lang, "part": range(PHRASE_PARTS),
                                    "phrases": [b"\n".join(part).decode() for part in parts]})
            tries.clear()

        for lang, words in texts:
            ids, names = _numbered(words)
            keys, parts, trie = ids, np.ones(len(ids), bool), tries[lang]
            for size, hashes in enumerate(_phrase_hashes(lang, names, ids), 2):
                starts = parts[:-1] & parts[1:] & (hashes > 0)
                if size < LONGEST:
                    places = _places(hashes[starts], bits)
                    starts[starts] = shared.value[places >> 3] >> (places & 7).astype(np.uint8) & 1
                at = np.flatnonzero(starts)
                # The number of the phrase without its last word, joined with that word's number.
                _, first, numbers, n = np.unique(
                    keys[at] * len(names) + ids[at + size - 1],
                    return_index=True, return_inverse=True, return_counts=True)
                for i, seen in zip(at[first].tolist(), n.tolist(), strict=True):
                    end = i + size - 1
                    trie[b" ".join(words[i:end])][words[end]] += seen
                keys, parts = np.zeros(len(ids), np.int64), starts
                keys[at] = numbers
            if sum(len(ends) for trie in tries.values() for ends in trie.values()) > phrases_kept:
                yield from rows()
        yield from rows()

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counted = (row for batch in batches for row in batch.itertuples(index=False))
        for (lang, _), rows in groupby(counted, lambda row: (row.lang, row.part)):
            trie: dict[str, Counter[str]] = defaultdict(Counter)
            for row in rows:
                for line in row.phrases.split("\n"):
                    beginning, ends = line.split("\t")
                    ends, totals = ends.split(" "), trie[beginning]
                    for word, n in zip(ends[::2], map(int, ends[1::2]), strict=True):
                        totals[word] += n
            found = [(lang, f"{beginning} {word}", n) for beginning, totals in trie.items()
                     for word, n in totals.items() if n >= least]
            yield pd.DataFrame(found, columns=["lang", "phrase", "f"])

    counted = _over_texts(docs, job, "lang string, part int, phrases string").where("phrases != ''")
    # Sorted, so that a task adds up one part at a time.
    return counted.repartition(shuffle_width(docs), "lang", "part").sortWithinPartitions(
        "lang", "part").mapInPandas(lambda batches: filter(len, add(batches)),
                                    "lang string, phrase string, f long")


def _part(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with the lowest score of all their cuts, and the counts of both sides."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), F.explode(
        F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(words, 1, F.col("k")).alias("first"),
        _part(words, F.col("k") + 1, F.size(words)).alias("rest"))
    for side, part in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(side)),
                         ["lang", part])
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (l + r)")
    return cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _contained(phrases: DataFrame) -> DataFrame:
    """Shorter phrases inside the given ones, with the count of the most frequent around each."""
    longer = phrases.select("lang", "f", F.split("phrase", " ").alias("words")).where(
        F.size("words") > 2)
    inner = longer.select("lang", "f", "words", F.explode(F.sequence(
        F.lit(2), F.size("words") - 1)).alias("size")).select(
        "lang", "f", "words", "size", F.explode(F.sequence(
            F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
    return inner.groupBy("lang", _part(F.col("words"), F.col("start"), F.col("size")).alias(
        "phrase")).agg(F.max("f").alias("around"))


def mine_collocations(docs: DataFrame) -> DataFrame:
    """Each language's best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Words are what spaces and tabs separate, with A-Z in lower case; phrases have
    two to four of them and do not cross punctuation or line ends.  ``a`` counts the
    phrase, ``n`` all words of its language.  A phrase is scored by its weakest cut:
    ``l`` and ``r`` count the parts, and the score is the share of their occurrences
    that the phrase makes up, in millionths.  Phrases that mostly occur inside one
    longer phrase are left out.

    NULL texts count as empty, a NULL language as ``und``; repeated rows count each
    time.  Texts are read whole, whatever their length, and other columns are not
    read.  An empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes six bytes or so, and starts a phrase of each length.
    bits = min(MOST_BITS, max(SLICE_BITS, (size // 2 // PHRASES_A_COUNTER).bit_length()))
    counted = materialize(_count_words(docs, bits), "word_counts")
    words = materialize(counted.where("word is not null").groupBy("lang", F.col("word").alias(
        "phrase")).agg(F.sum("n").alias("f")), "words")
    phrases = materialize(
        _count_phrases(docs, _frequent_places(counted, bits), bits), "phrase_counts")
    common = words.where(F.col("f") >= MIN_COUNT)
    around = F.coalesce("around", F.lit(0)) * 100 >= F.col("a") * CONTAINED_PERCENT
    best = _scored(phrases, common.unionByName(phrases)).join(
        _contained(phrases), ["lang", "phrase"], "left").where(~around)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).join(
        totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
