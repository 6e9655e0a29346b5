"""The whole pipeline on a small made-up corpus with one case for each stage."""

import random

import corpus_pipeline


def test_stages(spark, workdir):
    rng = random.Random(9)
    vocabulary = [f"word{i}" for i in range(3000)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, item, copied = say(60), say(30), say(120)
    texts = {1: say(100), 2: None, 3: "too short", 4: copied, 5: copied + " end", 6: copied, 7: f"{say(40)} {shared} {say(40)}",
             8: f"{say(40)} {shared} {say(40)}", 9: f"{say(50)} {item} {say(50)}", 10: "again and again " * 30}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()] + [(None, say(80), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, workdir), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{None, 1, 4, 5, 6, 7, 8, 9}, {None, 1, 4, 7, 8, 9}, {None, 1, 4, 7, 8, 9}, {None, 1, 4, 7, 8}]
    text = {r.doc_id: r for r in docs.collect()}
    assert text[1].text == texts[1] and text[7].text == texts[7].replace(shared + " ", "") and text[7].n_chars == len(text[7].text)
    done = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in done} == left[-1] and all(r.round_trip and r.n_tokens > 50 for r in done)
