"""The stages one after another on a few documents."""

import random

import corpus_pipeline


def test_stages(spark, scratch_dir):
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 8))) for _ in range(n))
    question, good = prose(14), prose(60)
    # Made-up contact data and texts.
    texts = {1: good, 2: good + " end", 3: "too short", 4: f"{prose(20)} {question} {prose(20)}", 5: None, 6: f"{prose(30)} me.1@mail.example.com {prose(30)}"}
    docs = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch_dir + "/documents.parquet")
    spark.createDataFrame([(0, question)], "item_id long, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in found} == {1, 6}

    docs = spark.read.parquet(scratch_dir + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns
    masked = corpus_pipeline.personal_data(spark, docs, scratch_dir).where("doc_id = 6").first()
    assert masked.text == texts[6].replace("me.1@mail.example.com", "<email>")
