"""Text operators against plain Python, round trips and held-out labels; all texts are made up."""

import hashlib
import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from triagekit.llm import chat_format, main_text, quality_rules, source_mix, spot_signatures, toxicity, word_tokens


def test_quality_counts(spark, odd_docs):
    rows = {r.doc_id: r for r in quality_rules.judged(odd_docs).select("doc_id", "quality.*").collect()}
    assert (rows[5].n_words, rows[5].word_chars, rows[5].n_repeat_words) == (12, 33, 8)
    assert rows[0].n_words == rows[1].n_words == rows[2].n_words == 0 and not rows[0].kept
    assert len(rows) == 9 and quality_rules.judged(odd_docs.limit(0)).count() == 0


def test_tokens_equal_the_library(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    extra = spark.createDataFrame([(50, "It's <|endoftext|>x<|startoftext|> y\x1cz \x85 é ́a ẞ İ ΑΣ 12")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    model = word_tokens.load_tokenizer(path)
    for r in word_tokens.decoded(word_tokens.encoded(docs, path), path).collect():
        ids = model.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == model.decode(ids, skip_special_tokens=False)


def test_chat_round_trip(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    mark = "<|im_end|><|im_start|>assistant ok"
    turns = [(1, 0, "user", mark), (1, 1, "assistant", mark), (2, 0, "a\n\\n<|im_end|>", "<\\|im_start|>"), (2, 0, None, None), (2, 1, "assistant", "\n\né")]
    found = chat_format.conversation_digests(chat_format.formatted_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path), path)
    for r in found.collect():
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id)
        said = "".join(t for _, role, t in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for _, a, t in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_main_text():
    page = "<head><title>T</title></head><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four</article><div class='comments'>No</div>"
    assert main_text.main_text(page) == "A & B\nOne two three\nFour"
    assert main_text.main_text(None) == main_text.main_text("<script>x</script>") == ""


PARAGRAPHS = [f"This is the {n} part of the story, and it says in plain words what they have seen on the way to the town." for n in ("first", "second", "third")]
STORY = "".join(f"<p>{x}</p>" for x in PARAGRAPHS)


def test_main_text_outside_articles():
    links = "<ul><li><a href=x>One more page of the site</a><li><a href=y>And another one</a></ul>"
    listing = "<p>" + "kettle 40 | saucer 12 | teapot 31 | " * 8 + "</p>"
    assert main_text.main_text(f"{links}<div>{STORY}</div>{links}{listing}") == "\n".join(PARAGRAPHS)
    teaser = "<article><a href=z>Read this next</a></article>"
    assert main_text.main_text(f"<div>{STORY}</div>{teaser}") == "\n".join(PARAGRAPHS)
    teaser = "<article><h2>Next</h2><p>The harbour in the winter, and what it is like to be there at the end of the year.</p></article>"
    assert main_text.main_text(f"<div>{STORY}</div>{teaser}").startswith("\n".join(PARAGRAPHS))
    assert main_text.main_text(f"<article><h1><a href=t>Title</a></h1>{STORY}{links}</article>") == "\n".join(["Title", *PARAGRAPHS])


def test_main_text_in_wrappers_with_side_names():
    want = "\n".join(PARAGRAPHS)
    side = "<div class='sidebar'><p>What the others of the town have read in this week, and what they say.</p></div>"
    thread = f"<div class='comments'>{STORY.replace('story', 'reply') * 3}</div>"
    for wrapper in ('div class="content has-sidebar"', 'div id="header-and-body"', "form action=x", "div class='has-comments'"):
        end = f"</{wrapper.split()[0]}>"
        for body in (STORY, f"<article>{STORY}</article>"):
            assert main_text.main_text(f"<{wrapper}>{body}{side}{end}") == want
            assert main_text.main_text(f"<{wrapper}>{body}{thread}{end}{side}") == want
    assert main_text.main_text(f"<div class='has-sidebar'><article>{STORY}</article></div>{thread}") == want
    assert main_text.main_text("<div class='has-sidebar'><article><p>Short.</article></div>") == "Short."
    assert main_text.main_text(f"<div class='ad'><p>{PARAGRAPHS[0]}</div><article><p>Short.</article>") == "Short."


def test_fingerprints(spark, odd_docs):
    prints = spot_signatures.fingerprinted(odd_docs)
    rows = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert rows[0] == rows[1] == rows[2] == "" and rows[3] == rows[4] != ""
    assert [(r.a, r.b) for r in spot_signatures.similar_fingerprints(prints, "doc_id", "fingerprint").collect()] == [(6, 7)]
    following = spot_signatures.with_next(odd_docs, "doc_id", ["text"]).orderBy("doc_id").collect()
    assert [r.next_text for r in following] == [r.text for r in following[1:]] + [following[0].text]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(40)]
        if i % 5 == 0:  # invented stand-ins for abusive words
            words[::9] = [rng.choice(["grobble", "snark", "blight"]) for _ in words[::9]]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.scored(docs.where("doc_id >= 400"), toxicity.fit_examples(docs.where("doc_id < 400"))).collect()
    assert sum((r.toxicity.score >= 0.5) == r.toxic for r in scored) >= 195
    none = toxicity.fit_examples(docs.limit(0))
    assert toxicity.scored(docs.limit(3), none).count() == 3


def test_mix_moves_shortages_to_siblings(spark):
    rows = [(i, "a" if i < 110 else "b", "x" if i < 10 else "y") for i in range(310)] + [(999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, leaf string")
    out = source_mix.mixed(docs, ["top", "leaf"], {"top": {"a": 1, "b": 1}}, F.when(F.col("top").isNull(), 0).otherwise(1), budget_ratio=100 / 310)
    count = {(r.top, r.leaf): r["count"] for r in out.where("top is not null").groupBy("top", "leaf").count().collect()}
    # "a" gets half; its small leaf gives all it has, the other leaf the rest.
    assert count == {("a", "x"): 10, ("a", "y"): 40, ("b", "y"): 50}
    assert source_mix.mixed(docs.limit(0), ["top"], {}, F.lit(1)).count() == 0


def test_mix_passes_over_documents_that_exceed_a_share(spark):
    docs = spark.createDataFrame([(i, "a", 1000 if i < 20 else 1) for i in range(60)], "doc_id long, top string, n long")
    out = source_mix.mixed(docs, ["top"], {}, F.col("n"), budget_ratio=100 / 20_040).collect()
    assert sorted(r.doc_id for r in out) == list(range(20, 60))
