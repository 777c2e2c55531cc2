"""Near-duplicate groups against all pairs of made-up texts."""

import random

from starloom.llm.near_duplicates import near_duplicates


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 8, 60, 150]))] for _ in range(12)]
    texts = []
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = f"W{rng.randrange(500)}"
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else "\n".join(words))
    texts += [None, "", " ", "one", "ONE", "one two"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, bucket int")
    found = sorted(map(tuple, near_duplicates(documents, percent=85).collect()))
    assert found == [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def test_pairs_at_the_threshold(spark):
    pairs = 4000
    words = lambda pair, side: " ".join([f"w{pair}x{i}" for i in range(80)] + [f"{side}{pair}x{i}" for i in range(10)])
    rows = [(2 * p + k, words(p, side)) for p in range(pairs) for k, side in enumerate("ab")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates(documents, percent=80, shingle=1).where("kept").count() == pairs


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
