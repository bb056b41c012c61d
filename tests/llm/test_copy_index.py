"""The index of texts against counters and sets in plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cellarlake.llm.copy_index import CuckooIndex, changed_index, exact_copies, live_texts


def digest(n):
    return hashlib.sha256(str(n).encode()).digest()


def test_index_follows_additions_and_removals():
    draw, index, plain = random.Random(1), CuckooIndex(buckets=2), Counter()
    for step in range(30_000):
        text = draw.randrange(4000)
        if draw.random() < 0.6:
            index.add(digest(text))
            plain[text] += 1
        else:
            index.remove(digest(text))
            plain[text] = max(0, plain[text] - 1)
        if step % 10_000 == 9_999:
            index = CuckooIndex.restored(*index.stored())
    assert index.buckets > 2
    assert all((digest(t) in index) == (plain[t] > 0) for t in range(4000))
    live = {d: n for d, n in zip(index.digests, index.copies) if n}
    assert live == {digest(t): n for t, n in plain.items() if n}


def test_equal_marks_are_told_apart():
    # Made-up digests with the same mark and bucket, as rarely happens.
    twins = [b"\0\7" + bytes(6) + bytes([i] * 24) for i in range(8)]
    index = CuckooIndex()
    for twin in twins[:6]:
        index.add(twin)
    index.remove(twins[2])
    assert [t in index for t in twins] == [True, True, False, True, True, True, False, False]


def test_batches_change_a_stored_index(spark):
    def texts(*numbers):
        return spark.createDataFrame([(digest(n),) for n in numbers], "digest binary")
    index = changed_index(None, 3, texts(*range(50), 1, 1, 2))
    index = changed_index(index, 3, texts(60, 2), texts(1, 3, 3, 77, *range(10, 20)))
    want = Counter([*range(50), 1, 1, 2, 60, 2]) - Counter([1, 3, *range(10, 20)])
    assert dict(map(tuple, live_texts(index).collect())) == {digest(t): n for t, n in want.items()}


def test_copies_equal_a_plain_grouping(spark, odd):
    got = exact_copies(odd.withColumn("digest", F.lit("old")), part_texts=2).collect()
    groups = defaultdict(list)
    rows = [(r["doc_id"], r["text"] or "") for r in odd.collect()]
    for doc, text in rows:
        groups[text].append(doc)
    want = []
    for doc, text in rows:
        keep = max((d for d in groups[text] if d is not None), default=None)
        want.append((doc, keep, len(groups[text]), doc == keep,
                     hashlib.sha256(text.encode()).hexdigest()))
    assert Counter(map(tuple, got)) == Counter(want)
    assert exact_copies(odd.limit(0)).collect() == []
