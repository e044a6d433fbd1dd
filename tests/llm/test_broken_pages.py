"""Made-up pages of about a megabyte that no browser would write, and parts named as not the article."""

import time

import pytest

from mizan.llm.main_text import main_text

BROKEN = {"open tags": "<a " * 350_000, "open quotes": "<a \"' " * 170_000, "scripts": "<script " * 130_000, "marks": "<!x " * 250_000,
          "nested adverts": "<div class=ad><p>Some text, here.</p>" * 27_000, "deep": "<div>" * 200_000 + "x"}


@pytest.mark.parametrize("name", BROKEN)
def test_broken_pages_take_no_longer_than_others(name):
    start = time.process_time()
    main_text(BROKEN[name])
    assert time.process_time() - start < 10


def test_joined_names_mark_adverts_and_comments():
    story = "<p>A long sentence about the topic, with words and marks.</p>" * 3
    page = (f"<main><h1>Title</h1>{story}<div class='ad-slot'>Buy now, please.</div><div class=sponsored-content>A partner says hello.</div>"
            "</main><div class=user-comments><p>I like it, really, very much indeed.</p></div>")
    assert main_text(page).split("\n") == ["Title"] + ["A long sentence about the topic, with words and marks."] * 3


def test_short_cells_amid_the_article_stay():
    # A made-up page without an article tag.
    first, last = "The two teams met again, and this is how it went, in short. " * 4, "Both sides were content, as the season had been long. " * 4
    page = (f"<nav><a href=x>Home</a></nav><h1>Scores of the season</h1><p>{first}</p><table><tr><td>A<td>3<tr><td>B<td>1</table>"
            f"<ul><li><a href=y>More scores</a></ul><p>{last}</p>")
    assert main_text(page).split("\n") == ["Scores of the season", first.strip(), "A", "3", "B", "1", last.strip()]
