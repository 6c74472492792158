"""Texts and pages made up to be hard: long runs, unclosed markup, and articles spread over several containers."""

import time

import pytest
from tokenizers import Tokenizer

from saleslane.llm import packing, surrogates, webtext
from saleslane.llm.queries import tokenizer_file

NOTE = "A short note of one sentence, outside the long part."
LONG = "Running text of the article's long middle part. " * 30


def page_text(html):
    parts = webtext.text_parts(html)
    return webtext.text_within(parts, webtext.main_container(parts))


@pytest.mark.parametrize(
    "html",
    [
        f"<div class='post'><div class='intro'>{NOTE}</div><div class='body'><p>{LONG}</div></div>",
        f"<body><p>{NOTE}</p><div class='body'><p>{LONG}</div></body>",
    ],
)
def test_introductions_in_containers_of_their_own_stay(html):
    assert page_text(html) == f"{NOTE}\n{LONG.strip()}"


def test_endings_in_containers_of_their_own_stay():
    assert page_text(f"<div><div class='body'>{LONG}</div><div class='end'>{NOTE}</div></div>") == f"{LONG.strip()}\n{NOTE}"


def test_unnamed_lists_of_links_go():
    links = "<a href='/'>Home</a> <a href='/news'>All the news of today and yesterday</a>"
    assert page_text(f"<body><div class='top'>{links}</div><div class='x'>{LONG}</div></body>") == LONG.strip()


@pytest.mark.parametrize("markup", ["<a ", '<a "', "<!--", "<script>", "<div>", "<p title='", "<div>x</td>"])
def test_a_megabyte_of_broken_markup_is_read_in_seconds(markup):
    start = time.time()
    page_text(markup * (1_000_000 // len(markup)))
    assert time.time() - start < 30


@pytest.mark.parametrize("initials", ["a.", "A. ", "a-b."])
def test_a_long_run_of_initials_is_read_once(initials):
    start = time.time()
    assert sum(1 for _ in surrogates.MENTION.finditer(initials * 200_000 + "Smith")) >= 1
    assert time.time() - start < 30


def test_a_million_spaces_are_encoded_like_by_the_tokenizers_library():
    path = tokenizer_file("byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    exact.no_truncation()
    exact.no_padding()
    with open(path, encoding="utf-8") as file:
        encode = packing.byte_level_encoder(file.read())
    for text in ("a" + " " * 1_000_000 + "b\n", "a  b"):
        assert list(encode(text)) == exact.encode(text, add_special_tokens=False).ids
