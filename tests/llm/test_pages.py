"""Page text: blocks, both passes and broken markup.  The pages are made up."""

import time

import pytest

from churnlab.llm.pages import extract_pages, main_text

LONG = "The ship was in the harbour for the night and the crew had gone to the town to see what was on at the fair."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- x --><div class="ad">{LONG}</div>
    <article><h1>Night &amp; day</h1><p><b>{LONG}<br>More&nbsp;of
      it.<p>Short.</p><p>Kjh wer zxc vbn qwe rty uio asd fgh jkl zxc vbn mnb vcx lkj hgf dsa poi uyt.</p>
    <div class="related"><a href="/x">Other story</a></div><section id="comments"><p>{LONG}</p></section></article>
    <aside><p>{LONG}</p></aside><form><p>{LONG}</p></form><footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(page).split("\n\n") == [
        "Night & day", f"{LONG} More of it.", "Short.",
        "Kjh wer zxc vbn qwe rty uio asd fgh jkl zxc vbn mnb vcx lkj hgf dsa poi uyt."]


def test_pages_without_an_article_element():
    page = f"<div><a href=1>One</a> <a href=2>Two</a></div><h2>Title</h2><p>{LONG}</p><p>Short</p><p>{LONG}</p><p>All rights reserved</p>"
    assert main_text(page).split("\n\n") == [LONG, "Short", LONG]


def test_names_do_not_outweigh_running_text():
    page = f"""<body><article><header class="entry-header"><h1>Headline</h1></header><p>{LONG}</p>
    <div class="share">Tell a friend</div><section id="related-work"><h2>Related work</h2><p>{LONG}</p></section></article>
    <div class="sidebar"><p>{LONG}</p></div></body>"""
    assert main_text(page).split("\n\n") == ["Headline", LONG, "Related work", LONG]
    page = f'<div class="content has-sidebar"><p>{LONG}</p><div class="social">Follow</div><p>{LONG}</p></div>'
    assert main_text(page).split("\n\n") == [LONG, LONG]


def test_other_languages_and_technical_paragraphs():
    polish = "Statek stał przez całą noc w porcie, a załoga poszła do miasta zobaczyć, co dzieje się na jarmarku."
    chinese = "那艘船整夜停在港口里，船员们都到城里去看集市上有什么热闹，直到天亮才回来。"
    links = '<ul><li><a href="/">Home</a></li></ul>'
    for text in (polish, chinese):
        assert main_text(f'{links}<div class="widget"><p>{text}</p><p>{text}</p></div>{links}') == f"{text}\n\n{text}"
    terms = "Parameters: width=640, height=480, depth=24, codec=raw, channels=3, stride=1920, alignment=16, endian=little."
    assert main_text(f"{links}<p>{terms}</p><p>{LONG}</p><p>{terms}</p>{links}") == f"{terms}\n\n{LONG}\n\n{terms}"


def test_unclosed_surroundings_do_not_swallow_the_article():
    assert main_text(f"<nav><ul><li>Menu<article><p>{LONG}</article>") == LONG


@pytest.mark.parametrize("part", [
    f'<div class="sidebar"><p>{LONG}</p></div>', f'<div class="site-footer">{LONG}</div>', f'<div id="header"><p>{LONG}</p></div>',
    f'<div id="comments"><article class="comment"><p>{LONG}</p></article></div>', f'<ol class="commentlist"><li><p>{LONG}</p></ol>',
    f'<aside><article><h3>Teaser</h3><p>{LONG}</p></article></aside>', f'<div class="left-sidebar"><article>{LONG}</article></div>'])
@pytest.mark.parametrize("page", ["<body><p>{own}</p>{part}</body>", "<body>{part}<div><p>{own}</p></div></body>",
                                  "<main><p>{own}</p></main>{part}", "<form>{part}<article><p>{own}</p></article></form>"])
def test_frames_and_comments_are_left_out(page, part):
    own = LONG.replace("ship", "boat")
    assert main_text(page.format(own=own, part=part)) == own


def test_sidebar_and_links_inside_the_main_element():
    linked = f'<p>So <a href="/x">{LONG}</a></p>'
    page = f'<main><p>{LONG}</p><div class="sidebar"><p>{LONG}</p></div>{linked}<p>{LONG}</p></main>'
    assert main_text(page).split("\n\n") == [LONG, f"So {LONG}", LONG]


def test_time_grows_with_the_page():
    start = time.process_time()
    assert main_text("<div><b>x" * 200_000 + f"<p>{LONG}").endswith(LONG)
    assert main_text("<nav><a>" * 200_000 + "</i>" * 200_000) == ""
    assert time.process_time() - start < 20


def test_odd_pages(spark):
    pages = ["", None, "plain", "<", "<p", "&#0;&bad;", f"<p>{LONG}" * 3, "<b>" * 5000]
    frame = spark.createDataFrame([(i, None, p, 1) for i, p in enumerate(pages)], "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in extract_pages(frame).collect()}
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got.values())
    assert got[0].text == got[1].text == "" and got[6].text == "\n\n".join([LONG] * 3)
    assert extract_pages(frame.limit(0)).count() == 0
