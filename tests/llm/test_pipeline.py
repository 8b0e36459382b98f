"""The corpus pipeline from stage to stage, and what the whole-table queries return."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nightwatch.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {
    "en": "the of and to in river market window garden letter morning captain silver paper station winter story bread music road",
    "fr": "le la de et un rivière marché fenêtre jardin lettre matin capitaine argent papier gare hiver histoire pain musique route",
    "pl": "rzeka targ okno ogród list poranek kapitan srebro papier stacja zima opowieść chleb muzyka droga miasto dom las",
}


def made_up_documents():
    """Invented prose in three languages with copies, poor texts and rows that lack things."""
    draw = random.Random(1)
    rows = []
    for lang, words in WORDS.items():
        for _ in range(60):
            text = " ".join(draw.choice(words.split()) for _ in range(draw.randrange(60, 120)))
            rows.append((len(rows), text, lang, draw.choice(["src0", "src1", None]), len(text)))
    good = len(rows)
    rows += [(good + i, rows[i][1].replace(" ", "  "), "en", "src1", 0) for i in range(20)]  # equal but for spaces
    poor = [None, "", "too short", "# * $ " * 40, "the same eight words come again and again " * 20]
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(poor)]
    return good, rows


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    good, rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(folder + "/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{len(results)}")
        docs = spark.read.parquet(f"{folder}/{len(results)}")
        results.append(docs)
    return folder, good, rows, results


def ids(docs):
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_every_page_is_judged(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/odd/pages.parquet")
    found = queries.url_verdicts(spark, f"{data_dir}/odd")
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert found.count() == pages.count() and found.where(~F.col("verdict").isin("allow", "block")).count() == 0
