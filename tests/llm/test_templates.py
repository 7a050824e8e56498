import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.slots import Page
from foldwise.llm.templates import infer_templates, extract_main_text
from foldwise.sources.workspace import materialize
from tests.llm.samples import sort_rows, pages, prose
from tests.support import session_conf


def article(seed):
    return [
        prose(f"title {seed}", 4),
        *(prose(f"{seed} {part}", 30) for part in range(1 + seed % 4)),
    ]


def make_non_semantic_page(seed, story_id):
    """Build a synthetic page whose sections can only be identified by repetition across pages."""
    title, *paragraphs = article(story_id)
    comments = "".join(
        f'<div class="k"><b>user</b><p>{prose(f"remark {seed} {n}", 25)}</p></div>'
        for n in range(seed % 6)
    )
    return (
        '<div class="a"><a href="/">Home</a> <a href="/x">More</a></div>'
        f'<div class="b"><p>{prose("about us", 200)}</p></div>'
        f'<div class="c"><div class="d"><h1>{title}</h1><p>Thanks for reading us.</p><p>{"<p>".join(paragraphs)}'
        f'<div class="e">Print this page</div></div><div class="f">{comments}</div></div>'
        f'<div class="g">{prose(seed, 8)}</div>'
    )


def make_table_page(seed):
    title, *paragraphs = article(seed)
    cells = [
        prose("menu", 150),
        f"<h2>{title}</h2>{'<br> <br>'.join(paragraphs)}",
        prose(seed, 6),
    ]
    return f"<table><tr><td>{'<td>'.join(cells)}</table>"


def make_nested_comments_page(seed):
    title, *paragraphs = article(seed)
    comments = "".join(
        f"<div class=m><div class=n>user {n}</div><p>{prose(seed + n, 9)}</div>"
        for n in range(seed + 1)
    )
    return f"<article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}{comments}</article>"


# A third of the first host's pages show the same article.
STORY_IDS = [0, 0, 0, 0, *range(1, 9)]
ROWS = [
    *(
        (seed, f"https://One.example/{seed}", make_non_semantic_page(seed, story_id))
        for seed, story_id in enumerate(STORY_IDS)
    ),
    *(
        (20 + seed, f"https://two.example/{seed}", make_table_page(seed))
        for seed in range(4)
    ),
    *(
        (25 + seed, f"https://three.example/{seed}", make_nested_comments_page(seed))
        for seed in range(4)
    ),
]


@pytest.fixture(scope="module")
def templates(spark):
    return materialize(infer_templates(pages(spark, ROWS, ["host", "token"])))


def test_tokens_with_same_occurrence_vector_form_nested_equivalence_classes(templates):
    classes = templates.filter("host = 'one.example'").collect()
    (root,) = [row for row in classes if row.parent_class is None]
    assert (
        root.n_pages,
        root.n_occurrences,
        sum(member.holder is not None for member in root.members),
    ) == (12, 12, 4)
    (comment_class,) = [row for row in classes if row.n_pages == 10]
    assert (comment_class.parent_class, comment_class.n_occurrences) == (
        root.class_id,
        30,
    )


def test_templates_extract_articles_where_single_page_heuristics_fail(spark, templates):
    edge_cases = [
        (30, None, "<p>No host</p>"),
        (31, "https://one.example/", None),
        (None, "https://new.example", ""),
        ROWS[0],
    ]
    expected = [
        *(
            "\n\n".join(article(story_id))
            for story_id in [*STORY_IDS, *range(4), *range(4)]
        ),
        "No host",
        "",
        "",
        "\n\n".join(article(0)),
    ]
    actual_df = extract_main_text(
        pages(spark, ROWS + edge_cases, ["text", "template"]), templates
    ).select("page_id", "url", "text")
    assert sort_rows(actual_df.collect()) == sort_rows(
        (*row[:2], text) for row, text in zip(ROWS + edge_cases, expected)
    )
    assert all(
        Page(html).main_text([]) != text for (_, _, html), text in zip(ROWS, expected)
    )


@pytest.mark.parametrize(
    "conf",
    [{}, {"spark.foldwise.llm.wholeTemplateMembers": "16"}],
    ids=["whole", "by page"],
)
def test_infers_templates_for_layouts_on_one_percent_of_host_pages(spark, conf):
    def make_common_layout_page(seed):
        title, *paragraphs = article(seed)
        return f"<main><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</main>"

    cases = [
        *(
            ("big", make_non_semantic_page(seed, story_id), story_id)
            for seed, story_id in enumerate(STORY_IDS)
        ),
        *(("big", make_table_page(story_id), story_id) for story_id in range(20, 32)),
        *(
            ("big", make_common_layout_page(story_id), story_id)
            for story_id in range(100, 1276)
        ),
        *(("small", make_table_page(story_id), story_id) for story_id in range(4)),
    ]
    rows = [
        (page_id, f"https://{host}.example/{page_id}", html)
        for page_id, (host, html, _) in enumerate(cases)
    ]
    with session_conf(spark, conf):
        actual = (
            extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
        )
    assert [row.text for row in sorted(actual)] == [
        "\n\n".join(article(story_id)) for *_, story_id in cases
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp;amp; simple &#233;&#x41; 1 < 2", "plain &amp; simple éA 1 < 2"),
        (
            "<P title='a > b'>one\n <b>t</b>wo<br>three<p>four</P>",
            "one two three\n\nfour",
        ),
        (
            '<title>T</title><script>x="</p>"</script><style>p{}</style><!-- <p>no</p> --><p>yes',
            "yes",
        ),
        ("<nav>Only a menu</nav><footer>and a footer</footer>", ""),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>By us</header><p>Text <a href=x>link</a>"
            '<span hidden>secret</span></p><div class="ad-slot">Buy</div><ul><li>a<li>b</ul><form>Mail<input></form>'
            '<section id="comments"><article>A comment longer than all the article</article></section></article>',
            "Title\n\nText link\n\na\n\nb",
        ),
        (
            '<form><div class="has-sidebar"><h1>Title</h1><p>Inside a form</p></div></form>',
            "Title\n\nInside a form",
        ),
        (
            "<main><section><p>First part</p></section><section><p>Second</p></section></main>",
            "First part\n\nSecond",
        ),
        (
            "<div class=text><div><p>Each in</p></div><div><p>a wrapper</p></div></div>",
            "Each in\n\na wrapper",
        ),
        (
            "<div class=col-4><h3>Aside</h3></div><div class=col-8><h2>Title</h2><p>Text</div>",
            "Title\n\nText",
        ),
        (
            "<div class=box><h1>Title</h1><p>Text</div><div class=box><h3>More</h3><p>Other</div>",
            "Title\n\nText",
        ),
        (
            '<p>See <a class="related" href=x>this</a> <span class="ad">Buy</span> too',
            "See this too",
        ),
        (
            '<pre><code>x = 1 <span class="code-comment"># why</span></code></pre>',
            "x = 1 # why",
        ),
        (
            '<h2 id="social-media">Social media</h2><table><tr class="header"><th>Name</table>',
            "Social media\n\nName",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h4>Sport</h4><h2>Title</h2></header><p>Text</p>"
            "<section><header><h3>Part</h3></header><p>More</p></section></article>",
            "Title\n\nText\n\nPart\n\nMore",
        ),
        (
            "<article><h1>Title</h1><p>Some text</p><section><h2>Thoughts</h2><article><p>Remark</article></section>",
            "Title\n\nSome text",
        ),
        (
            "<form><div id=menu>Home</div><div><p>Text</div></form><footer>A long footer</footer>",
            "Text",
        ),
        (
            '<div class="content-sidebar"><main><p>Text</main></div><footer>A long footer</footer>',
            "Text",
        ),
        ('<article class="post comments-open"><p>Text</article>', "Text"),
        (
            "<div role=main><h2>Title</h2><p>Text</div><div class=x><h2>Other</h2><p>Longer</div>",
            "Title\n\nText",
        ),
        (
            '<script src=//example.com/>code()</script><script src="a.js"/><p>Text',
            "Text",
        ),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65;",
            "\N{REPLACEMENT CHARACTER} A",
            id="endless references",
        ),
        pytest.param(
            "<div>" * 20_000 + "deep" + "</span>" * 20_000 + '<a href="',
            "deep",
            id="deeply nested",
        ),
    ],
)
def test_falls_back_to_markup_heuristics_without_template(html, text):
    assert Page(html).main_text([]) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ p div td li h1 article nav a script ! -- = " & # ; x'.split()
            + [" "]
        )
    ).map("".join)
)
def test_parser_handles_malformed_html(html):
    page = Page(html)
    assert isinstance(page.main_text([]), str) and list(page.tokens())
