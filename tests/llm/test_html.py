"""Text blocks of unusual pages; all pages are made up for these tests."""

from __future__ import annotations

import time

import numpy as np
import pytest

from marketlake.llm import html


def texts(page: str) -> list[str]:
    return [b.text for b in html.blocks(page)]


def test_quotes_count_after_an_equals_sign_only():
    assert texts('<p title="a > b" x=\'1>0\'>one</p><p don\'t>two</p><p "odd>three</p>') == ["one", "two", "three"]


def test_a_tag_without_an_end_takes_the_rest_of_the_page():
    assert texts("<p>kept</p><a href='x") == ["kept"]
    assert texts("<p>kept 1 < 2 and 3 <4</p><!doctype") == ["kept 1 < 2 and 3 <4"]


@pytest.mark.parametrize("part", ["<a ", '<a "', '<a b="<a c="', "<!", "<script ", "</a ", "<a = ", "< "])
def test_a_megabyte_of_open_tags_is_read_once(part):
    start = time.process_time()
    html.blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


def test_every_block_of_a_deeply_nested_page_is_kept():
    found = html.blocks("".join(f"<div>word{n} " for n in range(3000)))
    assert [b.text for b in found] == [f"word{n}" for n in range(3000)]
    assert max(len(b.path) for b in found) == html.MAX_DEPTH


def test_parts_hold_every_page_with_blocks_and_stay_small():
    sizes = [0, 50_000, 3, *[40] * 700, 0, 19_000, 2]
    parts = list(html.alike(sizes))
    assert sorted(n for part in parts for n in part) == [n for n, size in enumerate(sizes) if size]
    assert all(len(part) == 1 or len(part) <= html.BATCH_PAGES
               and len(part) * max(sizes[n] for n in part) <= html.BATCH_BLOCKS for part in parts)


def test_a_page_is_classified_alike_alone_and_beside_a_longer_one():
    short, long = (html.describe(html.blocks("<p>some words.</p>" * n)) for n in (3, 90))
    network = html.Network.new()
    assert np.allclose(network.predict([short])[0], network.predict([short, long])[0])
