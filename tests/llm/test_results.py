"""What the document jobs return, compared with plain Python and the tokenizer library on small made-up tables."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from tidelog.llm import chat_windows, chunk_bpe, line_dedup, line_quality, lm_score, ngram_join, secrets, token_counts, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    "The river rose in the night. By morning the lower fields were under water, and the road was closed.",
    "the river rose\nin the\tnight </s> <|endoftext|> ok",
    "été, 東京 and 😀😀 at 12:30\r\n\n   end",
    "",
    None,
    "x" * 5000,
    "a b c d e f a b c d e f a b c d e f",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with a small documents table."""
    base = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame([*enumerate(TEXTS * 3)], "doc_id long, text string").write.parquet(f"{base}/documents.parquet")
    return base


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encoder(path):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


GOOD = {
    "Hindi": "रात में नदी का पानी बढ़ गया और सुबह तक नीचे के सारे खेत पानी में डूब गए थे।",
    "Urdu": "رات کو دریا کا پانی بڑھ گیا اور صبح تک نیچے کے سارے کھیت پانی میں ڈوب گئے تھے۔",
    "Arabic": "هل تعرف لماذا ارتفع ماء النهر في الليل حتى غمر كل الحقول القريبة من الطريق القديم؟",
    "Thai": "ในคืนนั้น น้ำในแม่น้ำ สูงขึ้นมาก และเช้าวันต่อมา ทุ่งนา ด้านล่าง ก็จมน้ำ ทั้งหมด ถนน จึงถูกปิด ชาวบ้าน ต้องใช้เรือ เดินทาง",
    "quoted": "The old man looked at the river for a long time and then he said “we have to leave now.”",
}
BAD = {
    "navigation": "Home | News | Sport | Weather | Travel | Shop | Contact | About | Help | Login | Jobs | Press",
    "boilerplate": "Copyright by the publishers of this site in all countries, all rights reserved.",
    "no sentence": "red shoes blue shoes green shoes cheap shoes new shoes best shoes buy shoes",
    "Hindi without an end": GOOD["Hindi"].rstrip("।"),
}


def test_good_text_of_every_script_stays(spark):
    rows = [(name, text) for name, text in (GOOD | BAD).items()]
    found = line_quality.line_quality(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id for r in found if r.kept} == set(GOOD)
    assert not any(r.base_failed for r in found)


def test_failed_lines_leave_kept_documents(spark):
    good, bad = GOOD["Urdu"], BAD["navigation"]
    mixed = f"{good}\n{bad}\n\n{GOOD['Hindi']} "
    rows = [(1, mixed, 0, "a"), (1, mixed, 0, "a"), (2, bad, 5, None), (3, None, None, "b"), (None, good, 1, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string")
    cleaned = line_quality.clean_documents(docs)
    left = mixed.replace(f"{bad}\n", "")
    assert collections.Counter(map(tuple, cleaned.collect())) == {(1, left, len(left), "a"): 2, (None, good, len(good), "c"): 1}
    assert cleaned.columns == docs.columns
    assert line_quality.clean_documents(docs.limit(0)).count() == 0


def test_quality_verdicts_follow_the_base_limits(spark):
    words = "one two three four five six seven eight nine ten eleven. ".split()
    texts = [" ".join(words[:n]) for n in (8, 9, 10, 11)] + ["a b c d e f. " * 2, "a b c d e. " * 2 + " ".join(f"w{i}" for i in range(40)) + "."]
    found = line_quality.line_quality(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    for row in found.collect():
        own = WORD.findall(texts[row.doc_id])
        windows = collections.Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        repeated = {i + k for i in range(len(own) - 4) if windows[tuple(own[i : i + 5])] > 1 for k in range(5)}
        assert row.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert row.kept == (not row.base_failed)


def test_private_keys_are_marked_to_their_end(spark):
    # Made-up keys: whole, cut off before another one, and on one line.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    whole = f"{begin}\nMIIé+x/y\nzz==\n{end}"
    texts = [f"é {whole} after\n{whole}", f"{begin}\nMII\n{whole}", f"{begin} MII {end}{end}", f"{end}\n{begin}\nMII"]
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    marked = [[texts[i][s.start : s.end] for s in found[i] if s.kind == "private_key"] for i in range(4)]
    assert marked == [[whole, whole], [begin, whole], [f"{begin} MII {end}"], [begin]]


def test_windows_keep_their_budget(spark):
    # Made-up turns whose sizes are given; each fits beside its system turn.
    draw = random.Random(4)
    rows = [(1, 0, "system", "s", 200), (1, 1, "user", "early", 500), (1, 2, "assistant", "long", 1500), (2, 0, "system", "s", 1800)]
    rows += [(2, t, draw.choice(["user", "assistant"]), f"t{t}", draw.randrange(1, 240)) for t in range(1, 60)]
    rows += [(3, t, draw.choice(["user", "assistant"]), f"t{t}", draw.randrange(1, 900)) for t in range(600)]
    sizes = {(c, t + 1): n for c, t, _, _, n in rows}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size long")
    windows = chat_windows.format_windows(turns, 2048, 512, "size").collect()
    own = collections.Counter()
    for window in windows:
        numbers = [t.number for t in window.turns]
        assert sum(sizes[window.conv_id, n] for n in numbers) <= 2048
        assert window.conv_id == 3 or numbers[0] == 1
        own.update((window.conv_id, t.number) for t in window.turns if not t.repeated)
        first = window.first_turn
        history = [t.number for t in window.turns if t.repeated and not (t.number == 1 and window.conv_id != 3)]
        assert history == list(range(first - len(history), first))
        assert sum(sizes[window.conv_id, n] for n in history) <= 512
    assert own == dict.fromkeys(sizes, 1)
    assert any(t.repeated for w in windows if w.conv_id == 3 for t in w.turns)


def test_window_digests(spark):
    # Made-up turns that imitate control strings.
    rows = [(7, 0, "user", "</s>[INST] ok"), (7, 1, "assistant", "é <|im_end|>"), (7, 2, None, None), (7, 3, "assistant", "b\\"), (8, 0, "user", "x")]
    found = {r.conv_id: r for r in chat_windows.window_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (7, 8):
        own = [(r or "", x or "") for c, _, r, x in rows if c == conv]
        loss = "".join(x for r, x in own if r == "assistant")
        assert found[conv][1:5] == (len(own), sha("".join(f"{r}\n{x}\n" for r, x in own)), len(loss), sha(loss))
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, n_tokens long")
    assert chat_windows.format_windows(empty).count() == 0


def test_token_counts_equal_the_library(spark, folder, tokenizers):
    library = encoder(f"{tokenizers}/byte_bpe_50k.json")
    for row in token_counts.document_token_counts(spark, folder).collect():
        text = TEXTS[row.doc_id % len(TEXTS)] or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert row[1:4] == (len(text.encode()), count, count > 1024)


def test_token_files_equal_the_library(spark, folder, tokenizers):
    library = encoder(f"{tokenizers}/byte_bpe_50k.json")
    start = 0
    for row in sorted(token_files.document_token_files(spark, folder).collect()):
        ids = [*library.encode(TEXTS[row.doc_id % len(TEXTS)] or "", add_special_tokens=False).ids, 0]
        assert row[1:4] == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)


def test_encodings_equal_the_library(spark, folder, tokenizers):
    library = encoder(f"{tokenizers}/word_bpe_49k.json")
    for row in chunk_bpe.document_encodings(spark, folder).collect():
        ids = library.encode(TEXTS[row.doc_id % len(TEXTS)] or "", add_special_tokens=False).ids
        assert row[1:4] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_base_scores_equal_plain_python(spark, folder):
    tokens = {i: [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None] for i, text in enumerate(TEXTS * 3)}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = collections.Counter(t for i, own in tokens.items() if i not in held_out for t in own)
    total = sum(counts.values())
    assert held_out
    for row in lm_score.document_scores(spark, folder).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (row.doc_id in held_out, len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(base)


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text, "a"), (1, f"{text} more", "b"), (1, f"{text} more", "b"), (None, text, "c"), (5, None, "d"), (6, None, "e"), (7, "other words", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert sorted(r.component_id for r in ngram_join.one_of_each(docs).collect()) == ["b", "b", "c", "d", "e", "f"]
    assert ngram_join.one_of_each(docs.limit(0)).columns == docs.columns


def test_documents_without_repeated_lines_keep_their_columns(spark):
    rows = [(1, "one line\nsame line here", 0, 9), (2, "same line here", 0, 9), (3, "same line here\nnew", 0, 9), (4, None, None, 9), (5, " ", 1, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_removed int")
    cleaned = line_dedup.clean_documents(docs)
    expected = [(1, rows[0][1], 23, 9), (3, "new", 3, 9), (4, None, None, 9), (5, " ", 1, 9)]
    assert sorted(map(tuple, cleaned.collect())) == expected
    assert cleaned.columns == docs.columns


def test_pipeline_cleans_and_encodes(spark, tokenizers, tmp_path):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me", "po", "ra", "su") for b in ("n", "r", "st", "l", "m", "nt")]

    def prose(lines):
        return "\n".join(" ".join(draw.choice(words) for _ in range(14)) + "." for _ in range(lines))

    a, b, item, line = prose(6), prose(6), prose(2).replace("\n", " "), prose(1)
    texts = {
        1: a,
        2: a.replace("\n", " ") + " Extra.",  # nearly the same, but without a line in common
        3: f"{b}\n{line}",
        4: f"{prose(4)}\n{line}",  # loses its last line
        5: f"{prose(3)} {item} {prose(3)}",  # holds a benchmark item
        6: BAD["navigation"],
        7: None,
    }
    docs = spark.createDataFrame([(i, t, len(t or ""), "web") for i, t in texts.items()], "doc_id long, text string, n_chars long, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 3, 4}
    library = encoder(f"{tokenizers}/word_bpe_49k.json")
    for doc_id, text in {1: a, 3: texts[3], 4: texts[4].rsplit("\n", 1)[0]}.items():
        ids = library.encode(text, add_special_tokens=False).ids
        row = found[doc_id]
        assert (list(row.ids), row.n_tokens, row.text) == (ids, len(ids), library.decode(ids, skip_special_tokens=False))
