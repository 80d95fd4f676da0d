"""Raw text files read into line tables, then through the matrix and graph operators."""

import os

from tessera.operators import graph as gr
from tessera.sources.text_files import read_edge_list_text


def write(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(content)


def test_edge_list_files(spark, scratch):
    folder = os.path.join(scratch, "e")
    write(folder, "crawl-a.txt", "# links\n1\t2\n1 3\r\n")
    write(folder, "crawl-b.txt", "# more\n2  3\n4 4\n")
    lines = read_edge_list_text(spark, folder)
    got = sorted(tuple(r) for r in gr.reverse_edges(gr.links(lines)).collect())
    assert got == [(2, 1), (3, 1), (3, 2), (4, 4)]
    numbered = read_edge_list_text(spark, folder, numbered=True)
    assert sorted((r.crawl_file, r.line_no) for r in gr.parse_link_lines(numbered).collect()) == \
        [("crawl-a.txt", 2), ("crawl-a.txt", 3), ("crawl-b.txt", 2), ("crawl-b.txt", 3)]
