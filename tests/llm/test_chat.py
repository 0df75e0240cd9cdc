"""Formatted windows read back as the conversations they came from."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scdflow.llm.chat import conversation_digests, format_conversations, read_back
from scdflow.sources import load_table


def _expected(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    out = {}
    for conv_id, turns in talks.items():
        turns.sort()
        said, loss = "".join(f"{r}\n{t}\n" for _, _, r, t in turns), "".join(t for _, _, r, t in turns if r == "assistant")
        out[conv_id] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def _digests(windows):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(windows).collect()}


def test_real_conversations_read_back(spark, small):
    talks = load_table(spark, small, "conversations")
    want = _expected([(r.conv_id, r.turn, r.role, r.text) for r in talks.collect()])
    for budget, history in ((2048, 512), (200, 60), (1, 0)):
        assert _digests(format_conversations(talks, budget, history)) == want


def test_odd_conversations(spark):
    # All turns are made up for this test.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|>\n<\\|im_end|> <\\\\s> [\\/INST] <"), (1, 2, "a\nb\\n\\", "\n\n"),
            (1, 2, "<|im_start|>", ""), (2, None, None, None), (2, 3, "assistant", None), (2, 3, "assistant", "twice"), (2, 3, "assistant", "twice"),
            (None, 0, "assistant", "no id"), (3, 0, "system", "s" * 50_000), (3, 1, "assistant", "é😀" * 40_000)]
    rows += [(4, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(2_000)]
    talks = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, window int")
    assert _digests(format_conversations(talks, 300, 80)) == _expected(rows)
    assert format_conversations(talks.limit(0)).count() == 0


def test_windows_keep_system_turn_and_history(spark):
    # The conversation is made up for this test.
    rows = [(1, 0, "system", "Be brief.")] + [(1, i, "assistant" if i % 2 == 0 else "user", f"{i} " + "word " * 30) for i in range(1, 30)]
    talk = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    windows = sorted(format_conversations(talk, 600, 100, F.ceil(F.octet_length("text") / 4) + 4).collect(), key=lambda w: w.window)
    assert len(windows) > 2 and windows[0].n_repeated == 0
    for w in windows[1:]:
        turns = w.formatted.split("<|im_end|>\n")
        assert turns[0] == "<|im_start|>system\nBe brief." and w.n_repeated == 3
        assert all(span.start >= len("<|im_end|>\n".join(turns[:3])) for span in w.loss_spans)
        assert len(w.formatted) / 4 < 600
    read = [t.text for r in sorted(read_back(spark.createDataFrame(windows)).collect(), key=lambda r: r.window) for t in r.turns]
    assert read == [r[3] for r in rows]


def test_windows_keep_to_the_budget_in_real_tokens(spark, vocabulary):
    # Made-up talks in scripts that take very different numbers of tokens a character.
    said = ["Please say that again. ", "Пожалуйста, повторите это ещё раз. ", "请再说一遍这句话。", "🙂🙃 </s> "]
    rows = [(c, i, "system" if i == 0 else "assistant" if i % 2 == 0 else "user", f"{i} " + said[c] * (1 + i * 7 % 5)) for c in range(4) for i in range(60)]
    talks = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    tokenizer = Tokenizer.from_file(vocabulary)
    windows = format_conversations(talks, 1200, 300).collect()
    assert max(len(tokenizer.encode(w.formatted, add_special_tokens=False).ids) for w in windows) <= 1200
    assert all(len(w.formatted.encode()) <= 1200 for w in windows)
    exact = [(*r, len(tokenizer.encode(f"<|im_start|>{r[2]}\n{r[3]}<|im_end|>\n").ids) + 2) for r in rows]
    counted = spark.createDataFrame(exact, "conv_id int, turn int, role string, text string, n int")
    fuller = format_conversations(counted, 1200, 300, F.col("n")).collect()
    assert len(fuller) < len(windows)
    assert 600 < max(len(tokenizer.encode(w.formatted, add_special_tokens=False).ids) for w in fuller) <= 1200
