"""Text jobs against brute force, round trips and held-out rows, on small tables that the tests make up."""

import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from downfield.llm import (byte_pairs, languages, marks, near_duplicates, neighbours, packing, passages, pseudonyms, quality_rules,
                           site_quality, web_archives)

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, short, long, equal, edited and with shared passages."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgé", k=pick.randint(1, 7))) for _ in range(900)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    passage, base = prose(60), prose(150).split()
    edited = [" ".join(w if i % 40 != k else "new" for i, w in enumerate(base)) for k in range(12)]
    return [None, "", " \n\t", "one", "Two words", *[prose(n) for n in (49, 50, 80, 5000)], *["same text again " * 30] * 3,
            *edited, edited[0].upper(), *[f"{prose(30)}\n{passage}  {prose(30)}" for _ in range(4)], "line\nline\nother line\n", " x\x00y 🙂"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def empty(docs):
    return docs.where("doc_id < 0")


def split(text):
    return WORD.findall(text or "")


def test_quality_counts(docs, texts):
    for row in quality_rules.judge(docs).collect():
        words = split(texts[row.doc_id])
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (texts[row.doc_id] or "").split("\n") if split(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge(empty(docs)).count() == 0


def test_rule_order_changes_no_verdict(docs):
    measured = quality_rules.measure(docs)
    rules = quality_rules.standard_rules()
    verdicts = {tuple(r[0] is None for r in measured.orderBy("doc_id").select(quality_rules.cascade(order)).collect())
                for order in itertools.islice(itertools.permutations(rules), 0, 120, 40)}
    assert len(verdicts) == 1


def test_repeated_passages(docs, texts):
    windows = collections.Counter(tuple(w[i:i + 35]) for w in map(split, texts) for i in range(len(w) - 34))
    for group in (10, 3_000_000):  # with small groups, common anchors take their own way
        for row in passages.remove_repeats(docs, 35, group_windows=group).collect():
            words = split(texts[row.doc_id])
            gone = {j for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
            assert (row.n_words, row.n_removed) == (len(words), len(gone))
            assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert passages.remove_repeats(empty(docs)).count() == 0


@pytest.mark.parametrize("window", [5, 7, 10, 35, 50])
def test_suffixes_below_deep_nodes_are_those_that_occur_again(window):
    pick = np.random.default_rng(window)
    words = pick.integers(0, 3, 400)
    words[200:260] = words[20:80]
    windows = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    seen = collections.Counter(windows)
    levels = passages.prefixes(passages.mix(words.astype(np.uint64) + np.uint64(7)), window)
    assert passages.below_deep_nodes(levels).tolist() == [i for i, w in enumerate(windows) if seen[w] > 1]


def test_a_group_of_windows_needs_little_memory(spark):
    pick = random.Random(6)
    texts = [" ".join(f"w{pick.randrange(10**6)}" for _ in range(3000)) for _ in range(400)]
    frame = spark.createDataFrame(list(enumerate([*texts, texts[7]])), "doc_id long, text string").repartition(100)
    group = passages.stretches(frame, 50, 1, np.zeros(0, np.uint64), "doc_id", "text").toArrow()
    tracemalloc.start()
    found = passages.deep_repeats(group, 50)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found["id"].to_pylist()) == {7, 400}
    assert most < 60 * 401 * 2951 + (30 << 20)  # bytes a window, and 30 MB for the texts that are being read


def test_near_duplicate_groups(docs, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for words in (split((t or "").translate(lower)) for t in texts):
        sets.append(set(zip(*[words[i:] for i in range(4)])) or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for _ in group:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs, 80, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(empty(docs)).count() == 0


def test_short_texts_with_one_word_more_are_near_duplicates(spark):
    # Made-up texts of 7 words: 4 shingles, of which the longer copy has all and one more.
    short = [" ".join(f"w{i}x{k}" for k in range(7)) for i in range(300)]
    frame = spark.createDataFrame(list(enumerate([*short, *[f"{t} more" for t in short]])), "doc_id long, text string")
    got = near_duplicates.near_duplicates(frame, 80, 4).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 300 for i in range(600)}


def test_pseudonyms_keep_format_links_and_other_text(spark):
    # Made-up personal data; the second card number fails its check.
    rows = ["a ann.7@mail.example.com, +1 (312) 555-0199", "4111111111111111 4111111111111112", "4111 1111 1111 1111",
            "10.1.2.3. 999.1.1.1", "1980-02-29 2/30/1981", None, "", "nothing 12 here"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    new = [r.text for r in pseudonyms.pseudonymize(frame, "key").orderBy("doc_id").collect()]
    assert re.fullmatch(r"a \w{3}\.\d@\w{4}\.\w{7}\.com, \+1 \(\d{3}\) \d{3}-\d{4}", new[0]) and "ann.7" not in new[0]
    card, invalid = new[1].split()
    assert card == new[2].replace(" ", "") != "4111111111111111" and invalid == "4111111111111112"
    assert re.fullmatch(r"[\d.]+ 999\.1\.1\.1", new[3]) and not new[3].startswith("10.1.2.3")
    assert re.fullmatch(r"\d{4}-\d\d-\d\d 2/30/1981", new[4]) and new[5:] == rows[5:]


def test_cards_beside_other_numbers(spark):
    # Made-up personal data around well-known test card numbers.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    rows = [card, f"{card} 12/27", f"{spaced} 123", f"12 {card}", f"1234 {spaced} 123 2027", f"{spaced} 5500 0000 0000 0004 99",
            f"{card} 312-555-0199 1980-02-29", f"{card} 12/05/2025", f"{card} 10.1.2.3", "123 312-555-0199", "12 43 55 66 77 88 98 10",
            "7 " * 30_000 + card]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    new = pseudonyms.pseudonymize(frame, "key", count="n").orderBy("doc_id").collect()
    moved = new[0].text
    groups = " ".join(moved[i:i + 4] for i in range(0, 16, 4))
    assert moved != card and [r.text for r in new[1:5]] == [f"{moved} 12/27", f"{groups} 123", f"12 {moved}", f"1234 {groups} 123 2027"]
    assert new[5].text.startswith(groups) and new[5].text.endswith(" 99") and "5500 0000" not in new[5].text
    assert all(r.text.startswith(moved) for r in new[6:9]) and not any(x in r.text for r in new for x in ("0199", "02-29", "12/05", "10.1.2.3"))
    assert [r.n for r in new] == [1, 1, 1, 1, 1, 2, 3, 2, 2, 1, 0, 1] and new[10].text == rows[10]
    assert new[11].text == "7 " * 30_000 + moved


def test_pseudonym_key_stays_out_of_plans(spark):
    frame = spark.createDataFrame([("ann@example.com",)], "text string")
    hidden = pseudonyms.pseudonymize(frame, "made-up key 7")
    hidden.collect()
    assert "made-up key 7" not in hidden._jdf.queryExecution().toString()
    assert len(pseudonyms.secret_key(spark)) == 64 and pseudonyms.secret_key(spark) == pseudonyms.secret_key(spark)


def test_feistel_is_a_permutation(spark):
    numbers = spark.range(0, 35).select(pseudonyms.permute(F.col("id"), 7, 5, "key", "test").alias("n")).collect()
    assert sorted(r.n for r in numbers) == list(range(35))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_coding_equals_the_tokenizers_library(texts, name):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    pick = random.Random(2)
    odd = ["".join(pick.choices(["a", "b", "aa", " ", "  ", "\n", "'s", "É", "½", "<|endoftext|>", "Σ", "\x1c", "　"], k=25)) for _ in range(400)]
    work = byte_pairs.PairCoder(byte_pairs.read_spec(name), memory=500)
    for part in (texts, odd, texts):
        ids, first = work.encode(part)
        want = [x.ids for x in known.encode_batch([t or "" for t in part], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == want
        assert work.decode(ids.view(np.int32), first).to_pylist() == [known.decode(x, skip_special_tokens=False) for x in want]


def test_long_words_of_one_pattern_are_told_apart():
    from tokenizers import Tokenizer

    # The words differ in every letter, yet sums of powers modulo 2**64 are the same for both.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    pair = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, first = byte_pairs.PairCoder(byte_pairs.read_spec("word_bpe_49k.json")).encode([" ".join(pair), pair[1]])
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [x.ids for x in known.encode_batch([" ".join(pair), pair[1]], add_special_tokens=False)]


def test_coded_column_round_trip(docs, texts):
    coded = {r.doc_id: r for r in byte_pairs.encode_texts(docs, byte_pairs.read_spec("byte_bpe_50k.json")).collect()}
    assert {i: r.decoded for i, r in coded.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert coded[0].ids == coded[1].ids == []


def test_packing_places_every_token_once(docs, texts):
    spec, room = byte_pairs.read_spec("byte_bpe_50k.json"), 256
    placed = packing.pack_texts(docs, spec, room).collect()
    work = byte_pairs.PairCoder(spec)
    for i, text in enumerate(texts):
        ids = np.append(work.encode([text])[0], 0).astype("<u4")
        pieces = sorted((r for r in placed if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == room for r in pieces[1:])
        assert all(r.ids == ids[r.start:r.start + r.length].tobytes() for r in pieces)
    ends = collections.defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= room and len(ends) <= -(-sum(ends.values()) // room) + 1
    assert packing.pack_texts(empty(docs), spec).count() == 0


def test_packed_documents_show_checksums_of_their_ids(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    shown = packing.pack_documents(docs.sparkSession, str(tmp_path))
    assert shown.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    ids = {(r.doc_id, r.piece): r.ids for r in packing.pack_texts(docs, byte_pairs.read_spec("byte_bpe_50k.json")).collect()}
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in shown.collect()} == {k: zlib.crc32(x) for k, x in ids.items()}


def fewest_bins(sizes, room):
    """The optimum by trying every bin for every piece."""
    best = [len(sizes)]

    def place(rest, bins):
        if len(bins) < best[0] and not rest:
            best[0] = len(bins)
        elif len(bins) < best[0]:
            for i, filled in enumerate(bins):
                if filled + rest[0] <= room:
                    place(rest[1:], [*bins[:i], filled + rest[0], *bins[i + 1:]])
            place(rest[1:], [*bins, rest[0]])

    place(sorted(sizes, reverse=True), [])
    return best[0]


def test_packing_plans_are_optimal_on_small_tables():
    pick, beaten = random.Random(1), 0
    for _ in range(300):
        room = pick.choice([10, 20, 37])
        sizes = [pick.randint(*pick.choice([(1, room), (room // 4, room // 2 + 1)])) for _ in range(pick.randint(0, 9))]
        plan = packing.fewest_sequences(collections.Counter(sizes), room, returns=10**6)
        placed = collections.Counter(size for filling, times in plan for size in filling * times)
        assert placed == collections.Counter(sizes) and all(sum(filling) <= room for filling, _ in plan)
        used = sum(times for _, times in plan)
        assert used == fewest_bins(sizes, room)
        beaten += used < sum(times for _, times in packing.best_fit(collections.Counter(sizes), room))
    assert beaten


def test_bin_completion_beats_best_fit():
    counts = collections.Counter([6, 5, 5, 4, 4, 3, 3])  # best fit needs four bins of ten
    used = lambda plan: sum(times for _, times in plan)
    assert used(packing.fewest_sequences(counts, 10)) == 3


def test_languages_on_held_out_texts(spark):
    # Made-up languages: syllables of their own.
    pick = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "en", "gar", "isch"]}
    rows = [(i, lang, " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(30))) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    frame = spark.createDataFrame([*rows, (90, "aa", None), (91, "bb", "12 %"), (92, None, "kalomi")], "doc_id long, lang string, text string")
    samples = languages.sample_texts(frame.where("doc_id < 40"))
    for row in languages.identify(frame, samples).where("doc_id >= 40").collect():
        assert row.lang_pred == {90: "und", 91: "und", 92: "aa"}.get(row.doc_id, row.lang) and 0 <= row.score <= 1


def test_languages_of_many_letters(spark):
    # Made-up languages: equally many letters, none in both, so that only letters tell short texts apart.
    pick = random.Random(2)
    letters = {"aa": [chr(0x4E00 + 2 * i) for i in range(600)], "bb": [chr(0x4E01 + 2 * i) for i in range(600)]}
    rows = [(i, ("aa", "bb")[i % 2], "".join(pick.choices(letters[("aa", "bb")[i % 2]], k=200 if i < 100 else 20))) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = languages.identify(frame, languages.sample_texts(frame.where("doc_id < 100"))).where("doc_id >= 100").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 97


def test_languages_without_labels_and_of_sorted_tables(spark):
    # Made-up texts: the first half of the table knows one word, the second half another.
    frame = spark.createDataFrame([(i, "aa", ("first " if i < 500 else "second ") * 50) for i in range(1000)], "doc_id long, lang string, text string")
    row = languages.identify(frame.limit(1), languages.sample_texts(frame.limit(0))).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)
    sample = languages.sample_texts(frame)["aa"]
    assert 30_000 < len(sample) < 50_000 and 0.7 < sample.count("first") / sample.count("second") < 1.4


def test_costly_rules_come_late(spark):
    rows = spark.range(2000).withColumn("text", F.repeat(F.concat(F.col("id").cast("string"), F.lit("ab ")), 2000))
    slow = F.regexp_count("text", F.lit("(a|b)+ (a|c)")) < 0
    rules = [quality_rules.Rule("slow", slow | (F.col("id") % 2 == 0)), quality_rules.Rule("quick", F.col("id") % 2 == 0)]
    assert [r.name for r in quality_rules.order_rules(rows, rules, 2)] == ["quick", "slow"]


def test_neighbours_and_odd_vectors(spark):
    random_numbers = np.random.default_rng(3)
    vectors = [*random_numbers.standard_normal((400, 8)).tolist(), *[[1.0] * 8] * 60]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None, *[1.0] * 7], [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate([*vectors, *odd])), "id long, vector array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(frame, frame.where("id % 20 = 0"), 5, block_numbers=150 * 32).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    values, hits = np.array(vectors), 0
    for query in range(0, 460, 20):
        score = values @ values[query]
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(460), -score))[:5]) & set(got[query]))
    assert hits >= 0.9 * 5 * 23 and [x for x in got[420] if x >= 400] == [400, 401, 402] and set(got) == set(range(0, 460, 20))


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal long payloads, equal short ones, null and odd URLs.
    html = ["<p>é\r\n\r\n</p>" * 20, "short", None, "<p>é\r\n\r\n</p>" * 20, "short", "x" * 100]
    frame = spark.createDataFrame([(i, f"http://a.example/{i}\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = web_archives.write_archives(frame, f"file://{tmp_path}/archives")
    rows = {r.page_id: r for r in web_archives.read_records(index).collect()}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 0) if i == 3 else ("response", None))
        assert rows[i].html == (None if i == 3 else text or "")
    assert [r.page_id for r in web_archives.read_records(index.where("page_id = 5")).collect()] == [5]


def test_record_bytes_decide_how_many_tasks_read_them(spark):
    index = spark.createDataFrame([("a", i * 10**6, 10**6) for i in range(90)], "archive string, offset long, length long")
    assert web_archives.read_tasks(index) == 1 + 90 * 10**6 // (2 * web_archives.MOST) and web_archives.read_tasks(index.limit(0)) == 1


def test_site_quality_on_held_out_rows(spark):
    # Made-up documents: good prose and shouted repeats, on sites that differ in their share of both.
    pick = random.Random(8)
    rows = []
    for i in range(300):
        good = pick.random() < (0.9 if i % 3 else 0.3)
        words = ["".join(pick.choices("abcdefg", k=5)) for _ in range(60)]
        rows.append((i, " ".join(words) if good else "BUY!! " * 60, f"site{i % 3}", None if i % 2 else "p", good))
    frame = spark.createDataFrame([*rows, (900, None, None, None, None)], "doc_id long, text string, host string, path string, good boolean")
    scored = site_quality.score(frame.drop("good"), frame.where("doc_id < 150").select("doc_id", "good"), "host", "path")
    result = {r.doc_id: r for r in scored.collect()}
    assert len(result) == 301 and sum(result[i].kept == good for i, *_, good in rows[150:]) >= 145
    assert result[0].host_rate < result[1].host_rate


def test_marks_never_miss_a_listed_key(spark):
    table = spark.range(2000).selectExpr("cast(id AS int) AS id", "'x' AS `a.b`")
    marked = marks.possibly_listed(table, spark.range(0, 2000, 7), "id")
    assert marked.columns == ["id", "a.b", "_listed"] and marked.where("id % 7 = 0 AND NOT _listed").isEmpty()
    assert marked.where("id % 7 > 0 AND _listed").count() < 20
    assert marks.possibly_listed(table, spark.range(0), "id").where("_listed").isEmpty()
