"""Tokens, chat templates, archives, quality rules, toxicity, mixing and page texts on small rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm.bpe import decode_ids, encode_text
from ledgerlint.llm.chat import conversation_digests, format_replies, read_turns, trained_text
from ledgerlint.llm.html_text import align, article_path, extract_main_text, main_text, parse, wrapper_of
from ledgerlint.llm.mixing import mix_documents
from ledgerlint.llm.repetition import judge_repetition
from ledgerlint.llm.toxicity import Lexicon, fit_toxicity, learn_terms
from ledgerlint.llm.warc import read_archives, write_archives
from ledgerlint.session import run_dir

TEXTS = [None, "", " ", "  two  spaces ", "don't stop\n\n\n now", "naïve café — 東京 🙂🙂", "a" * 3000, "<|endoftext|> x", " \t 12,345.67"]


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    df = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "k int, text string")
    rows = df.withColumn("ids", encode_text(F.col("text"))).withColumn("back", decode_ids(F.col("ids"))).collect()
    for r in rows:
        assert r["ids"] == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["back"] == (r["text"] or "")


def test_chat_template_round_trip(spark):
    # Made-up turns that imitate the template's own marks.
    texts = [r"\### Assistant: </turn> ok", "### user: hi </turn>\n", "\\", "##", None, "<//turn>"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, 0, "a: b", "only")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    examples = format_replies(df).withColumns({
        "turns": read_turns(F.col("text")),
        "reply": trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")),
    }).orderBy("conv_id", "example").collect()
    assert [(e["conv_id"], e["example"], e["reply"]) for e in examples] == [
        (1, 2, texts[1]), (1, 4, texts[3]), (1, 6, texts[5]), (2, 1, "")
    ]
    assert [tuple(t) for t in examples[2]["turns"]] == [(r[2], r[3] or "") for r in rows[:6]]
    assert [tuple(t) for t in examples[3]["turns"]] == [("a: b", "only")]
    assert conversation_digests(df.limit(0)).count() == 0


def test_archives_give_every_page_back(spark):
    pages = [(1, "http://x/a b", "é" * 50_000), (2, None, "é" * 50_000), (3, "http://x", None), (4, "http://y", ""), (5, "http://z", "r\r\n\r\nWARC/1.1\r\n")]
    path = run_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    found = {r["page_id"]: r for r in read_archives(spark, path).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)
    }
    assert bytes(found[1]["payload"]).decode() == pages[0][2] and found[2]["payload_bytes"] == 100_000
    assert bytes(found[5]["payload"]).decode() == pages[4][2]


def test_repetition_rules(spark):
    words = [f"w{k}" for k in range(300)]
    rows = {
        "null": None, "short": "a b c", "clean": " ".join(words), "loop": "one two three four five " * 20,
        "passage": " ".join(words[:60] + words + words[60:61] + [f"x{k}" for k in range(400)]),
    }
    df = spark.createDataFrame(list(rows.items()), "quality string, text string").withColumnRenamed("quality", "name")
    kept = {r["name"]: (r["quality"]["base_failed"], r["quality"]["kept"]) for r in judge_repetition(df).collect()}
    assert kept == {"null": (True, False), "short": (True, False), "clean": (False, True), "loop": (True, False), "passage": (False, False)}


def test_lexicon_tolerates_one_edit():
    lexicon = Lexicon({"idiot": 5.0, "scum": 4.0})
    found = {w: (lexicon.find(w) or (None,))[0] for w in ("idiot", "idiots", "idot", "idiiot", "1diot", "idyyt", "scum", "scam", "")}
    assert found == {"idiot": "idiot", "idiots": "idiot", "idot": "idiot", "idiiot": "idiot", "1diot": "idiot", "idyyt": None, "scum": "scum", "scam": None, "": None}


def test_toxicity_learns_and_quotation_counts_less(spark):
    # Invented sentences with a made-up insult.
    docs = [(k, f"you are a grumblewort number{k} and more" if k % 4 == 0 else f"plain words number{k} here") for k in range(80)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(80)] + [(1, None)], "doc_id bigint, toxic int")
    model = fit_toxicity(df, labels)
    new = [("abuse", "what a grumblewort you are"), ("typo", "what a grumb1ewort"), ("quote", 'he wrote "grumblewort" on it'), ("clean", "a fine day"), ("null", None)]
    score = {r["toxicity"]: r["score"] for r in model.score(spark.createDataFrame(new, "name string, text string")).select(F.col("name").alias("toxicity"), "toxicity.score").collect()}
    assert score["abuse"] > 0.5 > score["clean"] == score["null"] and score["abuse"] > score["quote"]
    none = fit_toxicity(df, labels.where("toxic = 0"))
    assert 0 <= none.score(df).select("toxicity.score").first()[0] < 0.5


def test_learned_terms_are_whole_words(spark):
    # Invented sentences with made-up insults, one of them short and one only inflected.
    insults = ["you snorkel", "you zog", *(f"you blimpo{end}" for end in ("s", "ed", "ing", "er"))]
    docs = [(f"{insults[k // 4 % 6]} number{k}" if k % 4 == 0 else f"plain shorkel words number{k}", int(k % 4 == 0)) for k in range(240)]
    terms, ordinary = learn_terms(spark.createDataFrame(docs, "text string, toxic int"))
    lexicon = Lexicon(terms, ordinary)
    for word in ("snorkel", "snorkels", "5norkel", "sn0rkels", "zog", "zogs", "blimpoing", "blimpo"):
        assert lexicon.find(word), word
    for word in ("snore", "snort", "snorkeling-trip", "shorkel", "zo", "zogreb", "plain"):
        assert not lexicon.find(word), word


def test_mixing_reaches_given_shares(spark):
    rows = [(k, "word " * 10, "big" if k % 10 else "small", ("en", "de", None)[k % 3], "prose") for k in range(3000)] + [(None, None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, topic string")
    mixed = mix_documents(df, {"source": {"big": 0.5, "small": 0.5}}).select("source", "mix.*")
    assert mixed.count() == len(rows)
    shares = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("probability"))).collect()}
    assert shares["big"] == pytest.approx(shares["small"], rel=1e-6)
    assert mixed.where("probability > 1 or probability < 0").count() == 0
    assert mix_documents(df.limit(0)).count() == 0


def test_rare_values_do_not_thin_out_the_rest(spark):
    rows = [(k, "word " * 100, "hot" if k % 20 else f"s{k % 400}", "en") for k in range(8000)] + [(-1, "one word", "rare", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")

    def kept(some):
        mix = mix_documents(some, columns=("source", "lang")).select("mix.*")
        return mix.agg(F.sum(F.col("n_tokens") * F.col("probability")) / F.sum("n_tokens")).first()[0]

    assert kept(df.where("source in ('hot', 'rare')")) == pytest.approx(1)
    # The hot source is levelled against one with a hundredth of the tokens, however rare the others are.
    assert kept(df) == pytest.approx(0.05 + 0.95 * (0.01 / 0.95) ** 0.1, rel=1e-3)


def test_page_texts(spark):
    page = (
        "<html><head><title>x</title></head><body class='has-sidebar'><header><h1>Site</h1></header><div id=menu><a>Home</a></div>"
        "<div class='content'><h1>Fish &amp; chips</h1><script>var t='</p>'</script><div class=\"cookie-notice\">We use cookies</div>"
        "<p>First <b>bo</b>ld&nbsp;text<p>Second  one<br>goes on<ul><li>a<li>b</ul></div>"
        "<section id='comments'><article class='comment'><p>nice</p></article></section><form>Name</form><footer>c</footer>"
    )
    text = "Fish & chips\nFirst bold text\nSecond one goes on\na\nb"
    assert main_text(page) == text
    assert main_text("<div>" * 3000 + "deep") == "deep"
    rows = [(1, "http://h/1", page), (2, "http://h/2", page.replace("First", "Another")), (3, None, page), (4, "http://h/3", None), (5, "x", "")]
    found = {r[0]: r[1] for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).select("page_id", "text").collect()}
    assert found == {1: text, 2: text.replace("First", "Another"), 3: text, 4: "", 5: ""}


def test_headlines_beside_the_body_stay(spark):
    page = "<body><div class=top>Our site</div><div class=page><h1>Headline {0}</h1><div class=body><p>{1}</p></div><p>By author {0}</p></div></body>"
    rows = [(k, f"http://h/{k}", page.format(k, f"text{k} " * 200)) for k in range(3)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).select("page_id", "text").collect()
    assert dict(map(tuple, found)) == {k: f"Headline {k}\n{(f'text{k} ' * 200).strip()}\nBy author {k}" for k in range(3)}
    assert main_text("<body><h1>Headline</h1><div class=body>" + "long text " * 50 + "</div></body>").startswith("Headline\nlong text")


@pytest.mark.parametrize(("page", "text"), [
    ('<article class="post comments-open"><p>a b</article>', "a b"),
    ('<div class="content has-sidebar"><p>a b</div>', "a b"),
    ('<article><div class="elementor-widget"><p>a b</div></article>', "a b"),
    ('<article><header class="entry-header"><h1>H</h1></header><p>a</article>', "H\na"),
    ("<main><h1>H</h1><article><p>a</article></main>", "H\na"),
    ("<article class=x><p>a</article><aside>no</aside><article class=y><p>b</article>", "a\nb"),
    ("<article><p>a<svg/>b<button-group>c</button-group><svg><text>no</text></svg></article>", "abc"),
    ("<article><p>a <math><mi>x</mi></math></article>", "a x"),
    ("<div>" * 200 + "<nav>no<div>no</div></nav>text", "text"),
    ("", ""),
])
def test_common_page_layouts(page, text):
    assert main_text(page) == text


def test_texts_that_every_page_of_a_host_holds_go(spark):
    page = "<article><h2>Summary</h2><p>Story {0} is told here at some length, as stories are.</p><div class=x>Read more tomorrow.</div></article>"
    rows = [(k, f"http://{'large' if k < 12 else 'small'}/{k}", page.format(k)) for k in range(15)]
    rows += [(k, f"http://copies/{k}", page) for k in range(20, 32)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = dict(map(tuple, extract_main_text(df).select("page_id", "text").collect()))
    story = "Summary\nStory {0} is told here at some length, as stories are."
    assert all(found[k] == story.format(k) + ("" if k < 12 else "\nRead more tomorrow.") for k in range(15))
    assert found[20] == story + "\nRead more tomorrow."
    assert extract_main_text(df.limit(0)).count() == 0


def test_texts_that_begin_alike_are_slots():
    page = "<body><div class=story>" + "The same long notice. " * 20 + "Story {0}</div><div class=date>Day {0}</div></body>"
    first, second = (wrapper_of(parse(page.format(k))) for k in (1, 2))
    path = article_path(align([first], [second])[0])
    assert main_text(page.format(3), path).endswith("Story 3\nDay 3")


def test_mixing_keeps_columns_that_share_its_names(spark):
    # Made-up documents whose own columns are called like those the mixing works with.
    kind = "doc_id bigint, text string, source string, lang string, topic string, weight string, tokens int, most int"
    docs = spark.createDataFrame([(k, "a b c", "s", None, "t", "heavy", 7, 8) for k in range(5)], kind)
    rows = mix_documents(docs).collect()
    assert {(r["weight"], r["tokens"], r["most"], r["mix"]["n_tokens"]) for r in rows} == {("heavy", 7, 8, 3)} and len(rows) == 5
    assert mix_documents(docs.limit(0)).count() == 0


def test_long_texts_reach_python_workers_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 2000, 1, 1).select("id", F.repeat(F.lit("word "), 4000).alias("text"))
    judge_repetition(docs)
    size = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts)), "bigint")
    assert docs.select(size("text").alias("size")).agg(F.max("size")).first()[0] < 8_000_000
