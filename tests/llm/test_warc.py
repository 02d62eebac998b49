import hashlib
import random
import re
import time

import pytest

from pricepulse.llm import warc

PAGE = """<!DOCTYPE html><html lang="fr"><head><title>A &amp; B</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body><!-- <p>no</p> --><p title="x > y">One  <b>t</b>wo<br/>three &lt;3</p><a href="/a?b=1&amp;c=2">link</a><A HREF=x.html>more</A> 1 < 2</body></html>"""


def test_pairs_refer_to_their_response(spark):
    pages = [(1, "http://a/", PAGE, "x"), (2, None, None, "x"), (3, "http://b/", "", "x"), (4, "u", "<p>" * 50_000 + "end", "x"), (4, "u", "<p>" * 50_000 + "end", "x")]
    responses = warc.responses(spark.createDataFrame(pages, "page_id int, url string, html string, block string"), "2026-01-02T03:04:05Z")
    rows = warc.derivatives(responses, keep=("page_id",)).select("*", warc.serialized().alias("record")).collect()
    sources = {r.page_id: r for r in responses.collect()}
    assert len(rows) == 2 * len(pages) and len({r.record_id for r in rows}) == 8
    for r in rows:
        source = sources[r.page_id]
        assert (r.refers_to, r.target_uri, r.warc_date, r.headers, r.payload_digest) == (source.record_id, source.target_uri, source.warc_date, source.headers, source.payload_digest)
        assert r.block_digest == "sha256:" + hashlib.sha256(r.block.encode()).hexdigest()
        head, _, rest = r.record.partition("\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        assert fields["WARC-Refers-To"] == source.record_id and int(fields["Content-Length"]) == len(r.block.encode())
        assert rest == r.block + "\r\n\r\n"
    block = {(r.page_id, r.warc_type): r.block for r in rows}
    assert block[1, "conversion"] == "A & B\nOne two\nthree <3\nlinkmore 1 < 2"
    assert block[1, "metadata"] == "title: A & B\r\nlanguage: fr\r\nsource-header: Content-Type: text/html; charset=utf-8\r\noutlink: /a?b=1&c=2\r\noutlink: x.html\r\n"
    assert block[2, "conversion"] == block[3, "conversion"] == "" and block[4, "conversion"] == "end"


def test_tag_ends():
    """Ends agree with a search from every tag on its own."""
    draw = random.Random(3)
    whole = re.compile(r"""(?:"[^"]*"|'[^']*'|[^'">])*+>""")
    for _ in range(3_000):
        page = "".join(draw.choices("<a\"'> ", k=draw.randint(1, 14)))
        ends = warc.TagEnds(page)
        for at in range(len(page)):
            found = whole.match(page, at)
            assert ends.after(at) == (found.end() if found else page.find(">", at) + 1 or -1), (page, at)


@pytest.mark.parametrize("part", ["<a ", "<a '", '<i">"', "<title>", "<!-", "<script", "</script ", "<a href=", "<html lang ", '<a href="x>', "< "])
def test_broken_pages_take_seconds(part):
    page = part * (1_000_000 // len(part))
    began = time.process_time()
    warc.plain_text(page)
    warc.metadata_fields(page, None)
    assert time.process_time() - began < 20


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert warc.derivatives(warc.responses(pages, "2026-01-02T03:04:05Z")).count() == 0
