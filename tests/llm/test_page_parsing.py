"""Where tags, comments and elements end on pages that aren't well formed. All pages are made up."""

import time

import numpy as np
import pytest

from rsvpflow.llm.main_text import chosen_text, parse


def whole_text(source):
    page = parse(source)
    return chosen_text(page, np.ones(len(page.names), bool))


@pytest.mark.parametrize("source, text", [
    ("<p title=it's>one two</p><p>don't stop</p><p>three</p>", "one two don't stop three"),
    ("<!-->one<p>two</p><!-- x -->", "one two"),
    ("<!--->one<!-- a > b --!>two<!-- open", "onetwo"),
    ('one <a href="x>two</a>', "one two"),
    ("<a title='a > b' rel = \"c > d\" x>one</a>", "one"),
    ("<p 'a>one</p>it's", "one it's"),
    ("<ul><li>one<li>two<ul><li>three</ul>four</ul>", "one two three four"),
    ("<p>one<div>two</p>three</div>", "one two three"),
    ("<head><title>no</title><p>one", "one"),
    ("", ""),
])
def test_ends(source, text):
    assert whole_text(source) == text


def test_closing_tags_without_an_element_take_no_time():
    begin = time.monotonic()
    assert whole_text("<b>x</i>" * 100_000) == "x" * 100_000
    assert time.monotonic() - begin < 20
