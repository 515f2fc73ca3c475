"""The filter audit against counts made document by document, on odd rows."""

from itertools import permutations

from reportfold.llm import filter_audit

ALL = " ".join(f"w{i}" for i in range(100))


def plain_audit(docs, labels):
    """All rows of the audit, by applying every order of the filters to the documents."""
    smallest = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    rows = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = text.replace("\n", " ").split(" ")
        words = [w for w in words if w]
        fails = {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and smallest[text] < doc_id}.items() if failed}
        rows.append((lang or "", fails, [q for i, q, _ in labels if i == doc_id is not None], [t for i, _, t in labels if i == doc_id is not None]))
    found = {}
    for part in {r[0] for r in rows}:
        own, removed = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, here = [r for r in own if not any(r is x for x in left)], [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                removed[name] += len(here)
                found[part, "".join(order), step] = [
                    len(left), len(here), sum(name in r[1] for r in gone), sum(r[1] == {name} for r in own),
                    sum(1 in r[2] for r in here), sum(1 in r[3] for r in here)]
        for key, counts in found.items():
            if key[0] == part:
                counts.append(removed[key[1][key[2] - 1]])
    return {key: tuple(counts) for key, counts in found.items()}


def test_audit_equals_plain_counts(spark):
    docs = [(1, ALL, "en"), (2, ALL, "de"), (3, ALL, None), (3, ALL, None), (4, None, "en"), (5, "", "en"), (None, "", "en"), (None, ALL, None),
            (6, "A B # " * 50, "de"), (7, "same " * 200, "de"), (8, "same " * 200, "en"), (9, "ÄÖ" * 300, "en"), (10, ALL + " $", "de"),
            (11, "ten per cent A" * 1, ""), (12, "x\n" * 100_000, "en")] + [(20 + i, "copied", "en") for i in range(40)]
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, 1), (7, None, 1), (8, 1, None), (None, 1, 1), (25, 0, 1), (99, 1, 1)]
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, part string, mask int").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(filter_audit.mask_counts(frame, marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(docs, labels)
    assert len(found) == 3 * 120 * 5
    assert filter_audit.filter_interactions(filter_audit.mask_counts(frame.limit(0), marks)).isEmpty()


def test_sketch_clears_unique_texts_and_keeps_all_repeats(spark):
    from pyspark.sql import functions as F

    texts = spark.range(30_000).select("id", F.unhex(F.sha2(F.least("id", F.lit(29_000)).cast("string").cast("binary"), 256)).alias("digest"))
    kept = {r.id for r in filter_audit.possible_repeats(texts.repartition(5)).collect()}
    assert set(range(29_000, 30_000)) <= kept and len(kept) < 1_100
