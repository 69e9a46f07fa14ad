"""The corpus pipeline stage by stage, and text jobs over empty tables and tables with odd columns."""

import hashlib
import os
import random

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from downfield.llm import byte_pairs, languages, neighbours, packing, passages, pseudonyms, site_quality, web_archives

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: prose, junk, an edited copy, a shared passage and an invented address."""
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(800)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    passage, base = prose(70), prose(200)
    texts = [base, base + " more", f"{prose(80)} {passage} {prose(80)}", f"{prose(60)} {passage}", prose(90) + " ann@mail.example.com", "junk " * 80, "", None, prose(3000)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], FIELDS).write.parquet(f"{folder}/documents.parquet")
    return folder, texts, passage


def test_each_stage_takes_effect(spark, corpus):
    folder, texts, passage = corpus
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, folder)
        assert name == "packing" or docs.columns == before
        seen[name] = {r.doc_id: r for r in docs.collect()}
    assert set(seen["quality rules"]) == {0, 1, 2, 3, 4, 8} and set(seen["near duplicates"]) == {0, 2, 3, 4, 8}
    kept = seen["repeated passages"]
    assert passage not in kept[2].text and passage not in kept[3].text and kept[8].text == texts[8]
    assert all(r.n_chars == len(r.text) for r in kept.values())
    assert "ann@mail" not in seen["personal data"][4].text and seen["personal data"][0].text == texts[0]
    ids = {r.doc_id: r.ids for r in packing.cut_documents(spark.createDataFrame([(0, texts[0])], "doc_id long, text string"), byte_pairs.read_spec("byte_bpe_50k.json"), 2048).collect()}
    assert seen["packing"][0].ids == ids[0]


def test_whole_pipeline_packs_what_the_stages_keep(spark, corpus):
    assert {r.doc_id for r in corpus_pipeline.run(spark, corpus[0]).select("doc_id").collect()} == {0, 2, 3, 4, 8}


def test_digests_of_codes_and_kept_texts(spark, corpus):
    folder, texts, passage = corpus
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in byte_pairs.digest_encodings(spark, folder).collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert tuple(row[1:]) == (len(ids), sha(" ".join(map(str, ids))), sha(known.decode(ids, skip_special_tokens=False)))
    stripped = {r.doc_id: r for r in passages.strip_documents(spark, folder).collect()}
    assert stripped[3].kept_sha256 == sha(" ".join(texts[3].split()[:60])) and stripped[3].n_removed == 70
    assert stripped[8].kept_sha256 == sha(texts[8]) and stripped[7].kept_sha256 == sha("")


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], FIELDS)
    labels, vectors = spark.createDataFrame([], "doc_id long, good boolean"), spark.createDataFrame([], "id long, vector array<double>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert pseudonyms.pseudonymize(docs, "made-up key", count="n").isEmpty()
    assert byte_pairs.encode_texts(docs, byte_pairs.read_spec("word_bpe_49k.json")).isEmpty()
    assert web_archives.read_records(web_archives.write_archives(pages, f"file://{tmp_path}/archives")).isEmpty()
    assert neighbours.nearest(vectors, vectors, 3).isEmpty()
    assert site_quality.score(docs, labels, "source", "lang").isEmpty()
    assert languages.identify(docs, languages.sample_texts(docs)).isEmpty()
    one = spark.createDataFrame([(1, "some text", "en", "s", 9)], FIELDS)
    assert site_quality.score(one, labels, "source", "lang").first().score == 0.5
