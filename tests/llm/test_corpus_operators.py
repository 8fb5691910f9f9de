"""Corpus operators against plain versions of the same rules, on small tables with odd rows.

All texts, pages and chats are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from trialscope.llm import (chat, decontamination, linededup, mixing, quality, simhash, suffixes, tokens, toxicity,
                            warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeiou", k=rnd.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    shared = text(60)
    out = [None, "", " \n\t", "One", "one two", "aaaa " * 300, "x" * 900]
    out += [text(rnd.randint(5, 200)) + "\n" + (shared if i % 3 == 0 else "") + "\n  Common LINE of text \n" + text(9)
            for i in range(40)]
    out += [out[10]] * 4 + [out[11] + " extra", out[12].replace(" ", "  "), text(6000)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", (None, "a", "b", "c")[i % 4], 0, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_classes_match_all_pairs(docs, texts, empty):
    prints = {}
    for i, t in texts.items():
        words = [w.lower() for w in (t or "").encode().split()]
        runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_every_pair_within_two_bits_meets_at_an_anchor(spark):
    rnd = random.Random(1)
    base = [rnd.getrandbits(64) for _ in range(30)]
    near = [b ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for b in base]
    signed = {v - (1 << 64) if v >> 63 else v for v in base + near}
    got = {(r.a, r.b) for r in simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}


def test_repeated_lines_stay_in_their_first_document(docs, texts, empty):
    space = " \t\n\x0b\x0c\r"
    key = lambda line: line.strip(space).translate({c: c + 32 for c in range(65, 91)})
    first, holders = {}, Counter()
    for i, t in texts.items():
        for k in {key(line) for line in (t or "").split("\n")}:
            first.setdefault(k, i)
            holders[k] += 1
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in linededup.without_repeated_lines(docs).collect()}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        assert got[i] == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert linededup.without_repeated_lines(empty).count() == 0


def test_mix_meets_targets_and_repeats(docs, texts, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    taken = Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split()) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    largest = {r.source: max(x.size for x in rows if x.source == r.source) for r in rows}
    assert all(abs(taken[r.source] - r.target) <= largest[r.source] for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-3
    assert mixing.mix_sources(empty).count() == 0


def test_suffix_arrays_are_sorted():
    rnd = random.Random(2)
    for _ in range(300):
        data = bytes(rnd.choices(b"abc\xff", k=rnd.randint(0, 40)))
        assert suffixes.suffix_array(data, 100).tolist() == sorted(range(len(data) + 1), key=lambda i: data[i:])


def test_shared_prefixes_match_a_plain_comparison():
    rnd = random.Random(3)
    for _ in range(300):
        part = bytes(rnd.choices(b"ab\0\xff", k=rnd.randint(0, 30)))
        data = part + bytes(rnd.choices(b"ab\0", k=rnd.randint(0, 9))) + part[rnd.randint(0, 5):] + b"\0" * rnd.randint(0, 12)
        for limit in (3, 8, 17):
            heads = Counter(data[i:i + limit] for i in range(len(data) - limit + 1))
            want = [i + limit <= len(data) and heads[data[i:i + limit]] > 1 for i in range(len(data) + 1)]
            assert suffixes.common_prefixes(data, suffixes.suffix_array(data, limit), limit).tolist() == want


def test_repeated_passages_are_cut_as_when_all_windows_are_compared(docs, texts, empty):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    expected = {}
    for i, d in data.items():
        cut = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                cut[k:k + 200] = True
        if cut.any():
            runs = int((np.diff(np.concatenate(([0], cut.astype(int)))) == 1).sum())
            expected[i] = (int(cut.sum()), runs, np.frombuffer(d, np.uint8)[~cut].tobytes())
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.repeated_text(docs).collect()}
    assert got == expected
    assert suffixes.repeated_text(empty).count() == 0


def test_archives_give_back_every_page_whatever_the_ranges(spark):
    html = [None, "", "tiny", "tiny", "<p>" + "é" * 200, "<p>" + "é" * 200, os.urandom(40_000).hex(), "\x1f\x8b\x08" * 99]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i} a", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    for split in (700, 1 << 20):
        got = {r.page_id: r for r in warc.archive_pages(pages, split_bytes=split).collect()}
        assert sorted(got) == list(range(len(html)))
        for i, h in enumerate(html):
            data = (h or "").encode()
            assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert (got[i].record_type, got[i].refers_to) == (("revisit", 4) if i == 5 else ("response", None))
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_token_shards_round_trip(docs, texts, empty, scratch):
    from tokenizers import Tokenizer
    path = tokens.default_tokenizer()
    encoder, at = Tokenizer.from_file(path), 0
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokens.token_output(docs, path).collect()}
    for i in sorted(texts):
        ids = np.array(encoder.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        assert got[i] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    index = tokens.write_tokens(docs, path, scratch)
    assert [r.doc_id for r in tokens.read_tokens(index.where("doc_id = 11"), scratch).collect()] == [11]
    assert tokens.token_output(empty, path).count() == 0


def test_quality_counts_and_model(docs, texts, empty):
    got = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    for i, t in texts.items():
        words = (t or "").encode().split()
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.quality_rules(empty).count() == 0


def test_probabilities_after_any_context_add_up_to_one(docs, texts):
    entries = {(r.half, r.size, r.backoff, r.gram): r.value
               for r in quality.kneser_ney(quality.count_ngrams(docs)).where("lang = 'en'").collect()}
    chars = {g for half, size, backoff, g in entries if half == 0 and size == 1 and not backoff}

    def log_p(gram):
        if not gram:
            return -np.log(0x110000)
        own = entries.get((0, len(gram), False, gram))
        return own if own is not None else entries.get((0, len(gram) - 1, True, gram[:-1]), 0) + log_p(gram[1:])

    for context in ("", "a", " Comm"[:5], "ommon", "zzzzz", "mon L"):
        total = sum(np.exp(log_p(context + c)) for c in chars) + (0x110000 - len(chars)) * np.exp(log_p(context + "\uffff"))
        assert abs(total - 1) < 1e-6


def test_garbled_text_of_any_script_and_shuffled_words_are_rejected(spark):
    # Made-up texts: words follow each other in a fixed order, and the last texts are garbled on purpose.
    rnd = random.Random(6)
    rows, bad = [], set()
    for lang, first, size in (("ru", 0x430, 32), ("zh", 0x4E00, 600), ("en", 97, 26)):
        words = ["".join(chr(first + rnd.randrange(size)) for _ in range(rnd.randint(2, 5))) for _ in range(150)]
        follow = {w: rnd.sample(words, 3) for w in words}
        for i in range(150):
            text = [rnd.choice(words)]
            while len(text) < 120:
                text.append(rnd.choice(follow[text[-1]]))
            if i % 50 == 0:
                bad.add(len(rows))
                text = [rnd.choice(words) for _ in text] if lang == "en" else [
                    "".join(chr(first + rnd.randrange(size)) for _ in w) for w in text]
            rows.append((len(rows), " ".join(text), lang))
    got = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in got if not r.base_failed and not r.kept} == bad


def test_only_whole_conversations_are_rendered(spark):
    turns = {1: ["hi"], 2: ["hi", "yes"], 3: ["hi", "yes"], 4: ["hi", None], 5: ["yes"], 6: ["hi", "yes", ""]}
    rows = [(c, k, ("user", "bot")[k % 2], t) for c, ts in turns.items() for k, t in enumerate(ts)]
    log = spark.createDataFrame(rows + rows[:3], "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r.text for r in chat.format_chats(log).collect()}
    assert sorted(got) == [4, 5, 6] and got[5] == "<|user|>\nyes\n"
    assert chat.format_chats(log.limit(0)).count() == 0


def test_toxicity_on_texts_kept_from_learning(spark, docs):
    rnd = random.Random(3)
    usual = ["".join(rnd.choices("aeioustrnl", k=rnd.randint(2, 7))) for _ in range(3000)]
    def text(toxic):
        words = rnd.choices(usual, k=120)
        for _ in range(4 * toxic):
            words[rnd.randrange(120)] = rnd.choice(["grumbwog", "zlorpfik"])
        return " ".join(words)
    model = toxicity.fit_toxicity([text(1) for _ in range(90)], [text(0) for _ in range(180)])
    rows = [(i, text(i % 2)) for i in range(100)]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.doc_id % 2) for r in scored]) > 0.9
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs.drop("score"), model).collect())


def test_many_rare_toxic_phrases_are_learned():
    # Made-up words stand for insults: 300 of them, each in few documents.
    rnd = random.Random(8)
    word = lambda letters, n: "".join(rnd.choices(letters, k=n))
    usual, rare = [word("aeioustrnl", rnd.randint(2, 7)) for _ in range(3000)], [word("bcdfgkmpqvwxz", 9) for _ in range(300)]

    def text(insults):
        words = rnd.choices(usual, k=120)
        for at in rnd.sample(range(120), len(insults)):
            words[at] = insults.pop()
        return " ".join(words)

    model = toxicity.fit_toxicity([text(rnd.sample(rare, 12)) for _ in range(600)], [text([]) for _ in range(600)])
    assert sum(any(f" {w} "[i:i + 5].encode() in model.toxic for i in range(7)) for w in rare) > 240


def test_changed_benchmark_items_are_found(spark, docs, empty):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choices("abcdefghiklmnoprstuw", k=rnd.randint(3, 9)))
    items = [" ".join(word() for _ in range(30)) for _ in range(20)]
    def changed(text):
        at = rnd.randrange(len(text))
        return text[:at] + "q" + text[at + 1:]
    rows = [(i, " ".join(word() for _ in range(50)) + "\n" + changed(t.upper() if i % 2 else t)) for i, t in enumerate(items)]
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert got <= {(i, i) for i in range(20)} and len(got) >= 18
    assert decontamination.benchmark_matches(docs, bench).count() == 0
    assert decontamination.benchmark_matches(empty, bench).count() == 0


def test_most_items_are_found_at_any_allowed_number_of_edits(spark):
    # Made-up items; every kind of edit is spread over them.
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choices("abcdefghiklmnoprstuw", k=rnd.randint(3, 9)))
    items = [" ".join(word() for _ in range(rnd.randint(6, 50))) for _ in range(100)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for share, least in ((0, 100), (0.05, 98), (0.1, 90), (0.15, 75)):
        rows = []
        for i, text in enumerate(items):
            chars = list(text)
            for at in rnd.sample(range(len(chars)), int(share * len(chars))):
                chars[at] = rnd.choice(("", "q", chars[at] + "x"))
            rows.append((i, " ".join(word() for _ in range(rnd.randint(0, 40))) + " " + "".join(chars) + " " + word()))
        found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
        assert len(found) >= least
        assert all(r.edits <= 0.2 * r.item_chars and r.doc_id == r.item_id for r in found)


def test_items_without_spaces_and_short_items_are_found(spark):
    rnd = random.Random(10)
    chinese = "".join(chr(0x4E00 + rnd.randrange(900)) for _ in range(200))
    docs = [chinese, "They sing a song", "A singer", "aaaa " * 5000, "x" * 20_000, None, ""]
    items = [chinese[60:100], chinese[120:126], "SING", "aaaa " * 9, None, "  "]
    frame = lambda texts, name: spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string")
    got = decontamination.benchmark_matches(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in got} == {(0, 0, 0), (0, 1, 0), (1, 2, 0), (3, 3, 0)}
