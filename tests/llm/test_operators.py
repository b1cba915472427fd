"""The corpus operators against plain versions, on small rows with odd ones among them."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

import brute
from brute import SCHEMA
from tidewatch.llm import (byte_bpe, language, mixing, ngram_lm, quality, simhash, sketch, substring, token_counts,
                           token_files)
from tidewatch.llm.bktree import BKTree
from tidewatch.llm.components import components
from tidewatch.llm.queries import byte_bpe_round_trip, tokenizer_file
from tidewatch.llm.shared import shared_folder, utf8

def by_id(df, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) for row in df.collect()}


def test_token_files(spark, docs, texts, empty, repeated):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def written(df):
        folder = shared_folder(spark, "test")
        token_files.write_token_files(df, folder, path, end_id=1)
        return token_files.read_token_files(spark, folder)

    want = brute.token_files(texts, lambda t: tokenizer.encode(t, add_special_tokens=False).ids)
    assert by_id(written(docs), "start", "n_tokens", "ids_crc32") == want
    assert written(empty).count() == 0
    rows = sorted(written(repeated).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None] * 4 + [1] * 4
    assert [r.start for r in rows][1:] == np.cumsum([r.n_tokens for r in rows]).tolist()[:-1]


def test_bk_tree_finds_all_within_radius():
    draw = np.random.default_rng(3)
    prints = np.unique(draw.integers(0, 1 << 12, 400, dtype=np.uint64) << np.uint64(20))
    found = {(i, int(j)) for i, near in BKTree(prints).near(prints, 2) for j in near}
    assert found == {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if np.bitwise_count(a ^ b) <= 2}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 129), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 5 for i in (5, *range(100, 130))}


def test_near_duplicates(docs, texts, empty, repeated):
    prints = {i: brute.simhash(t) for i, t in texts.items()}
    group = brute.groups(prints)
    assert by_id(simhash.near_duplicates(docs), "fingerprint", "component_id") == {
        i: (format(p, "016x"), group[i]) for i, p in prints.items()}
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(empty).count() == simhash.one_of_each(empty).count() == 0
    found = simhash.one_of_each(repeated).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in found) == [(0, ""), (1, "a b c"), (1, "other")]


def test_links_join_prints_that_differ_in_few_bits(spark):
    draw = random.Random(5)
    prints = {i: draw.getrandbits(64) for i in range(60)}
    for i in range(60, 300):
        prints[i] = prints[draw.randrange(i)] ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    found = components(simhash.links(spark.createDataFrame([(signed(p),) for p in prints.values()], "print long")))
    component = {r.node: r.component for r in found.collect()}
    want = brute.groups(prints)
    pairs = {(want[i], component.get(signed(p), signed(p))) for i, p in prints.items()}
    assert len(pairs) == len(set(want.values())) == len({c for _, c in pairs})


def test_token_counts(docs, texts, empty, repeated):
    path = tokenizer_file("piece_bpe_32k.model")
    model = token_counts.unigram_of(path)

    def fewest(text):
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            spelled = len(text[end - 1].encode())
            ways = [(best[end - 1][0] + spelled * model.rare, best[end - 1][1] - spelled)]
            ways += [(best[a][0] + model.scores[text[a:end]], best[a][1] - 1) for a in range(end) if text[a:end] in model.scores]
            best.append(max(ways))
        return -best[-1][1]

    want = {i: (len(brute.words(t)), sum(fewest(token_counts.MARK + w) for w in brute.words(t))) for i, t in texts.items()}
    assert by_id(token_counts.token_counts(docs, path), "n_words", "n_tokens") == want
    assert token_counts.token_counts(empty, path).count() == 0
    assert token_counts.token_counts(repeated, path).count() == 8


def test_token_counts_of_very_long_words():
    model = token_counts.Unigram({"a": -3.0, "ab": -2.5, "b": -3.5, "bab": -4.0, "é": -6.0, "abba": -3.2})
    rng = random.Random(1)
    words = ["".join(rng.choices("abé☃", [9, 9, 1, 1], k=k)) for k in (0, 1, 3, 40, 4096, 4097, 9000)]

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            spelled = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + spelled * model.rare, best[end - 1][1] - spelled)]
            ways += [(best[end - len(p)][0] + own, best[end - len(p)][1] - 1)
                     for p, own in model.scores.items() if word[:end].endswith(p)]
            best.append(max(ways))
        return -best[-1][1]

    assert list(model.counts(words)) == [plain(w) for w in words]
    assert [model.count(w) for w in words] == [plain(w) for w in words]


def test_repeated_passages(docs, texts, empty, repeated):
    found = substring.without_repeats(docs, "n", "cut")
    assert found.columns == [*docs.columns, "n", "cut"]
    want = brute.repeats(texts)
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: (r.n, r.cut, brute.words(r.text)) for i, r in rows.items()} == want
    assert all(rows[i].text == t for i, t in texts.items() if not want[i][1])
    assert substring.without_repeats(empty).count() == 0
    rows = substring.without_repeats(repeated).collect()
    assert len(rows) == 8 and sum(r.text is None for r in rows) == 2


def test_passages_meet_across_batches():
    sent = substring._send([(i, 0, 0, np.arange(30, dtype=np.uint64) + np.uint64(5 * i)) for i in (0, 1)], 20, 10, 8)
    first = [row for row in sent if "hashes" not in row]
    assert [(int(s) >> 32, int(s) & 0xFFFFFFFF) for row in first for s in row["start"]] == [(0, 25)]


def test_windows_match_by_their_whole_hash():
    # Two windows with one anchor, whose hashes differ in a single high bit.
    full, window = 1 << 64, 20
    back = pow(0xD6E8FEB86659FD93, -1, full)

    def unmixed(h):
        for _ in range(2):
            h = (h ^ h >> 32) * back % full
        return h ^ h >> 32

    words = np.random.default_rng(1).integers(0, full, (40, window), np.uint64)
    anchor = lambda own: int(substring._sequences(own, 10).min())
    for own in words:
        other = own.copy()
        total = unmixed(int(substring._sequences(own, window)[0]))
        wanted = unmixed(int(substring._sequences(own, window)[0]) ^ 1 << 50)
        other[-1] = (int(own[-1]) + (wanted - total) * pow(substring.BASE, 1 - window, full)) % full
        if anchor(own) == anchor(other):
            break
    assert anchor(own) == anchor(other)
    assert int(substring._sequences(own, window)[0] ^ substring._sequences(other, window)[0]) == 1 << 50
    assert all("hashes" in row for row in substring._send([(0, 0, 0, own), (1, 0, 0, other)], window, 10, 8))

    def found(*texts):
        sent = [row for i, t in enumerate(texts) for row in substring._send([(i, 0, 0, t)], window, 10, 8)]
        rows = [{k: v if k == "block" else v.tobytes() for k, v in row.items()} for row in sent]
        return sum(batch.num_rows for batch in substring._parse_block(rows, window))
    assert (found(own, own), found(own, other)) == (1, 0)


def test_byte_bpe(spark, docs, texts, empty, repeated):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {i: (encoding.encode_ordinary(t or ""),) for i, t in texts.items()}
    assert by_id(byte_bpe.encode_texts(docs, path), "ids") == want
    # Small chunks: most texts are stitched, and the run of one letter cannot be.
    short = byte_bpe.encode_texts(docs, path, chunk=64, overlap=24)
    assert by_id(short, "ids") == want
    assert short.columns == [*docs.columns, "ids"]
    decoded = short.select("doc_id", byte_bpe.decoder(path)("ids").alias("bytes"))
    assert by_id(decoded, "bytes") == {i: ((t or "").encode(),) for i, t in texts.items()}
    assert byte_bpe.encode_texts(empty, path).count() == 0
    assert byte_bpe.encode_texts(repeated, path, chunk=64, overlap=24).count() == 8


def test_byte_bpe_round_trip(spark, docs, texts, repeated, tmp_path):
    def found(df, name):
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        return byte_bpe_round_trip(spark, f"{tmp_path}/{name}")

    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    ids = by_id(byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken")), "ids")
    assert by_id(found(docs, "docs"), "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (len(ids[i][0]), sha256(" ".join(map(str, ids[i][0])).encode()), sha256((t or "").encode()))
        for i, t in texts.items()}
    assert sorted(r.decoded_sha256 for r in found(repeated, "repeated").collect()) == sorted(
        sha256((r.text or "").encode()) for r in repeated.collect())


def test_id_lists_of_null_empty_and_sliced_rows():
    ids = pa.array([[7], None, [], [1, 2], [3]], pa.list_(pa.int32()))
    assert [*byte_bpe.id_lists(ids)] == [[7], [], [], [1, 2], [3]]
    assert [*byte_bpe.id_lists(ids[3:])] == [[1, 2], [3]]


def test_ordinary_long_texts_are_stitched(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(i, " ".join("word" * draw.randint(1, 3) for _ in range(60 + i))) for i in range(60)]
    docs, path = spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("byte_bpe_50k.tiktoken")
    want = by_id(byte_bpe.encode_texts(docs, path), "ids")
    tables, save = {}, byte_bpe.saved
    monkeypatch.setattr(byte_bpe, "saved", lambda df, name: tables.setdefault(name, save(df, name)))
    assert by_id(byte_bpe.encode_texts(docs, path, chunk=128, overlap=40), "ids") == want
    stitches = tables["stitches"]
    assert stitches.count() > 2 * len(rows)
    assert stitches.where(stitches.start.isNull()).count() == 0


def test_mix(docs, texts, empty, repeated):
    found = mixing.mix(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes = {i: len(brute.words(t)) for i, t in texts.items()}
    total = {s: sum(sizes[i] for i in sizes if source[i] == s) for s in source.values()}
    want = brute.targets(total)
    assert {r.doc_id: (r.size, r.source_size, pytest.approx(r.target)) for r in found} == {
        i: (n, total[source[i]], want[source[i]]) for i, n in sizes.items()}
    for s in total:
        taken = sum(r.copies * r.size for r in found if r.source == s)
        assert abs(taken - want[s]) <= max(sizes[i] for i in sizes if source[i] == s)
    assert max(r.copies for r in found) <= 2
    assert by_id(mixing.mix(docs.repartition(2)), "copies") == {r.doc_id: (r.copies,) for r in found}
    rows = mixing.mixed(docs)
    assert rows.columns == docs.columns
    assert sorted(r.doc_id for r in rows.collect()) == sorted(r.doc_id for r in found for _ in range(r.copies))
    assert mixing.mix(empty).count() == mixing.mixed(empty).count() == 0
    assert mixing.mix(repeated).count() == 8


def test_sampled_words_come_near_the_target(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(1, 60), "en", "hot" if i % 3 else f"s{i % 7}", 0, "", 0) for i in range(4000)]
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA)).groupBy("source", "target").agg({"*": "count"}).collect()
    taken = mixing.mix(spark.createDataFrame(rows, SCHEMA)).selectExpr("source", "copies * size as n").groupBy("source").sum("n")
    taken = dict(taken.collect())
    assert all(abs(taken[r.source] - r.target) <= 60 for r in found)


def test_sketches(spark, docs, texts, empty, repeated):
    rows = sketch.with_next(docs)
    order = sorted(texts, reverse=True)
    assert by_id(rows, "text", "next_text") == {
        i: (texts[i] or "", texts[order[(k + 1) % len(order)]] or "") for k, i in enumerate(order)}
    found = by_id(docs.select("doc_id", sketch.as_text(sketch.sketch(utf8().cast("string"))).alias("s")), "s")
    same = [i for i, t in texts.items() if t == texts[3]]
    assert len(same) == 3 and len({found[i] for i in same}) == 1
    assert all(bool(found[i][0]) == bool(brute.words(t)) for i, t in texts.items())
    assert sketch.with_next(empty).count() == 0
    assert sketch.with_next(repeated).where("next_text is not null").count() == 8


def test_containment_of_a_part_in_a_much_longer_text(spark):
    words = [f"w{i}" for i in range(6000)]
    row = spark.createDataFrame([(" ".join(words), " ".join(words[:800] + [f"x{i}" for i in range(800)]))], "a string, b string")
    assert row.select(sketch.containment(sketch.sketch(row.a), sketch.sketch(row.b))).first()[0] == pytest.approx(0.5, abs=0.15)


def test_quality(spark, docs, texts, empty, repeated):
    found = quality.judged(docs)
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert by_id(found, *names) == {i: brute.quality(t) for i, t in texts.items()}
    failed = {i: n < 50 or 100 * again > 50 * n for i, (n, *_, again) in by_id(found, *names).items()}
    assert by_id(found, "base_failed") == {i: (f,) for i, f in failed.items()}
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found.collect() if r.kept}
    assert quality.judged(empty).count() == quality.good_documents(empty).count() == 0
    assert quality.judged(repeated).count() == 8


def test_a_host_that_fails_more_than_others_gets_no_leniency(spark):
    draw = random.Random(4)
    good = lambda: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(60))
    rows = [(i, good() + "\nmore" * (20 if i % 10 == 0 else 0), "en", "fine", 0, "", 0) for i in range(100)]
    rows += [(i, good() + "\nmore" * (20 if i % 10 else 0), "en", "bad", 0, "", 0) for i in range(100, 200)]
    rows += [(200, good() + "\nmore" * 20, "en", "new", 0, "", 0)]
    kept = {r.doc_id for r in quality.judged(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {*range(100), *range(100, 200, 10)} | (kept & {200})


def test_symbol_junk_is_rejected_on_good_hosts(spark):
    # Junk made up for the test: one document in ten of every host.
    draw = random.Random(4)
    good = lambda: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(60))
    rows = [(i, good() + " #" * (20 if i % 10 == 0 else 0), "en", f"h{i % 7}", 0, "", 0) for i in range(210)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = {i for i in range(210) if i % 10}
    assert {r.doc_id for r in quality.judged(docs).where("kept").collect()} == want
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == want


def test_languages(spark, empty, repeated):
    draw = random.Random(6)
    parts = {"aa": ["tion", "the", "ing", "ou"], "bb": ["sch", "ung", "ei", "ich"], "ru": ["ого", "ств", "ние", "про"]}
    text = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 3))) for _ in range(n))
    rows = [(i, text(lang, draw.randint(3, 60)), lang, None, 0, "", 0) for i, lang in enumerate(list(parts) * 60)]
    train = spark.createDataFrame(rows[:120], SCHEMA)
    model = language.learn(train)
    test = rows[120:] + [(900, text("aa", 40) + " " + text("bb", 25), None, None, 0, "", 0), (901, None) + (None,) * 5, (902, "42 !") + (None,) * 5]
    found = {r.doc_id: r for r in language.languages(spark.createDataFrame(test, SCHEMA), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in rows[120:])
    mixed = found[900]
    assert [s.lang for s in mixed.spans] == ["aa", "bb"] and abs(mixed.spans[1].start - 40) <= 2 and 0.5 < mixed.score < 0.9
    assert [(found[i].lang_pred, found[i].score) for i in (901, 902)] == [("und", 0.0)] * 2
    assert language.languages(empty, model).count() == 0
    unlearned = language.languages(repeated, language.learn(empty)).collect()
    assert {r.lang_pred for r in unlearned} == {"und"}


def test_rare_languages_are_learned_and_copies_count_once(spark):
    # Words made up for the test, of two invented languages.
    draw = random.Random(9)
    parts = {"aa": ["tion", "the", "ing", "ou"], "zz": ["sch", "ung", "ei", "ich"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=2)) for _ in range(40))
    rows = [(text("aa"), "aa") for _ in range(1500)] + [(text("zz"), "zz") for _ in range(3)]
    learn = lambda rows: language.learn(spark.createDataFrame(rows, "text string, lang string"), sample=100, triples=20)
    model = learn(rows)
    assert model.langs == ["aa", "zz"]
    assert [model.label(text(lang))[0] for lang in ("aa", "zz") * 5] == ["aa", "zz"] * 5
    copied = learn(rows + rows[-1:] * 400)
    assert copied.rows == model.rows and np.array_equal(copied.scores, model.scores)


def test_viterbi_takes_the_best_path():
    draw = np.random.default_rng(8)
    model = language.LanguageModel({"abc": {"a": 1, "b": 1, "c": 1}}, switch=2.0)
    for _ in range(30):
        scores = -draw.exponential(1.5, (7, 3)).astype("f4")
        paths = np.stack(np.meshgrid(*[range(3)] * 7), -1).reshape(-1, 7)
        worth = lambda p: scores[range(7), p].sum() - 2.0 * np.count_nonzero(np.diff(p))
        assert worth(model._path(scores)) == pytest.approx(max(map(worth, paths)), abs=1e-4)


def test_bigram_model(spark, docs, texts, empty, repeated):
    def scored(train, df):
        folder = shared_folder(spark, "test")
        ngram_lm.train(train, folder)
        model = ngram_lm.load(spark, folder)
        return df.select("doc_id", ngram_lm.scores(model)(utf8()).alias("s")).select("doc_id", "s.*")

    learned = {i: t for i, t in texts.items() if i % 3}
    plain = brute.Bigrams(learned.values(), ngram_lm.discounts)
    found = by_id(scored(docs.where("doc_id % 3 != 0"), docs), "n_tokens", "n_known", "base_score", "score")
    short = {i: t for i, t in texts.items() if len(brute.words(t)) < 200}
    assert {i: found[i] for i in short} == {
        i: (n, known, pytest.approx(base), pytest.approx(score)) for i, (n, known, base, score) in
        ((i, plain.scores(t)) for i, t in short.items())}
    assert sum(plain.chance("\n", w) for w in [*plain.count, "not a word"]) == pytest.approx(1)
    assert scored(empty, docs).where("n_known = 0 and score <= 0").count() == len(texts)
    assert scored(repeated, repeated).count() == 8


def test_a_long_run_of_windows_with_one_anchor(spark):
    # The ten-word run has a very low hash, so all 99,000 words of this made-up text go to one block as few long runs.
    text = " ".join("w2276071 " * 10 + f"n{i}" for i in range(9000))
    docs = spark.createDataFrame([(1, text), (2, "x " * 5 + text)], "doc_id long, text string")
    found = by_id(substring.without_repeats(docs), "n_words", "n_removed")
    want = brute.repeats({1: text, 2: "x " * 5 + text})
    assert found == {i: row[:2] for i, row in want.items()}


def test_a_first_word_longer_than_one_run():
    text = "X" * (5 << 20) + " and two more words " + "y" * (4 << 20)
    assert simhash.fingerprint(text.encode()) == brute.simhash(text)


def test_long_documents_are_repeated_sooner(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('w ', if(id % 2 = 0, 10, 90)) text", "'s' source")
    often = dict(mixing.mix(docs).groupBy("size").avg("copies").collect())
    assert often[90] > often[10] + 0.1
