"""Main text and URL verdicts of web pages."""

from __future__ import annotations

import pytest

from jobsight.llm.articles import main_text, with_main_text
from jobsight.llm.urls import judged

TEXT = "The text of this article is long enough to be decided, and it has the usual function words in it."


def test_article_without_what_stands_beside_it():
    page = f"""<html><head><title>Title</title><style>p {{}}</style></head><body class="with-sidebar">
      <header><p>{TEXT}</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <div class="cookie-notice">{TEXT}</div><article><header><h1>A &amp; B</h1></header><!-- {TEXT} -->
      <p>{TEXT}<br>Next&nbsp;line <b>bold<p>Short.<script>"</p>"</script><p>{TEXT} &lt;tag&gt;</p>
      <div class="ad">{TEXT}</div><form><p>{TEXT}</p></form></article>
      <section id="comments"><p>{TEXT}</p></section><aside>{TEXT}</aside><footer>{TEXT}</footer></body></html>"""
    assert main_text(page) == f"A & B\n\n{TEXT} Next line bold\n\nShort.\n\n{TEXT} <tag>"


def test_short_blocks_follow_their_neighbours():
    links = '<div><a href="/a">some other page</a> <a href="/b">and one more page</a></div>'
    assert main_text(f"<body>{links}<div>Menu</div>{links}<p>{TEXT}</p><p>Yes.</p><p>{TEXT}</p>") == f"{TEXT}\n\nYes.\n\n{TEXT}"


# Invented news in Polish, Vietnamese and Chinese, whose function words the rules don't list.
NEWS = {
    "pl": ("Rada miasta przyjęła wczoraj budżet, który przewiduje większe wydatki na szkoły oraz drogi lokalne.",
           "Mieszkańcy mogą zgłaszać uwagi jeszcze przez trzy tygodnie, potem projekt trafi pod głosowanie."),
    "vi": ("Hội đồng thành phố hôm qua đã thông qua ngân sách mới với nhiều khoản chi hơn cho trường học.",
           "Người dân có thể gửi ý kiến trong ba tuần tới trước khi dự án được đưa ra biểu quyết lần cuối."),
    "zh": ("市议会昨天通过了新的预算案，其中学校和地方道路的支出将会明显增加。", "居民可以在未来三周内提出意见，之后该项目将进行最后的投票表决。"),
}


@pytest.mark.parametrize("language", NEWS)
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
@pytest.mark.parametrize("links", ["", '<ul><li><a href="/1">abc</a><li><a href="/2">def</a></ul>'])
def test_articles_in_other_languages(language, around, links):
    first, second = NEWS[language]
    menu = '<nav><a href="/">Start</a></nav><div><a href="/a">Menu</a> <a href="/b">Login</a></div>'
    assert main_text(f"<body>{menu}{around.format(f'<p>{first}</p>{links}<p>{second}</p>')}") == f"{first}\n\n{second}"
    assert main_text(f"<body>{menu}{around.format(f'<p>{first}</p><p>{second}</p>{links}')}") == f"{first}\n\n{second}"


def test_linked_paragraphs_and_short_articles_stay():
    linked = 'As <a href="/r">the long report of the city council</a> said.'
    assert main_text(f"<article><p>{TEXT}</p><p>{linked}</p><p>{TEXT}</p></article>") \
        == f"{TEXT}\n\nAs the long report of the city council said.\n\n{TEXT}"
    assert main_text('<article><p>One line.</p><p>Two.</p><p><a href="/x">More</a></p></article>') == "One line.\n\nTwo."


def test_marked_parts_of_an_article_end_where_they_should():
    for part in ('<p class="notice">Gone</p>', '<p class="notice">Gone', '<p><span class="share">Gone</span></p>',
                 '<a class="comments-link" href="/c">Gone</a>', '<a class="share" href="/c"><div>Gone</a></div>',
                 '<ul><li class="ad">Gone<li>Kept.</ul>', '<table><tr><td class="ad">Gone<td>Kept.</table>'):
        kept = "Kept.\n\n" if "Kept" in part else ""
        assert main_text(f"<article><p>{TEXT}</p>{part}<p>{TEXT}</p></article>") == f"{TEXT}\n\n{kept}{TEXT}", part
    assert main_text(f'<article><p>{TEXT} <em class="x">One</em> <span class="share">Gone</span> <code>line</code>.</p></article>') \
        == f"{TEXT} One line."
    assert main_text(f"<head><title>Title</title><body><p>{TEXT}</p>") == TEXT


def test_menus_end_however_much_is_open_inside():
    for inside in ("<b>x", "<div>x", '<div><a href="/x">x'):
        assert main_text(f"<nav>{inside * 1000}</nav><article><p>{TEXT}</p></article>") == TEXT


def test_wrappers_named_after_what_they_hold():
    article, beside = f"<article><p>{TEXT}</p><p>{TEXT}</p></article>", f'<div class="comments"><p>{TEXT * 9}</p></div>'
    for wrapper in ('class="has-sidebar"', 'id="page" class="site fixed-header"', 'class="comments-open"', 'class="widget"'):
        assert main_text(f"<div {wrapper}>{article}{beside}</div><p>{TEXT}</p>") == f"{TEXT}\n\n{TEXT}", wrapper
        assert main_text(f"<div {wrapper}><article>Short.</article></div>") == "Short.", wrapper
        assert main_text(f"<div {wrapper}><h1>Title</h1><p>{TEXT}</p>{beside}</div>") == f"Title\n\n{TEXT}", wrapper
    assert main_text(f'<div class="fixed-header"><p>{TEXT}</p>{beside}</div>') == TEXT
    assert main_text(f'<p>{TEXT}</p><x-box class="comments">{TEXT}</x-box><p>{TEXT}</p>') == f"{TEXT}\n\n{TEXT}"
    teaser = f'<div class="related"><article>{TEXT}</article></div>'
    assert main_text(f'<div class="fixed-header"><p>{TEXT}</p><p>{TEXT}</p></div>{teaser}').startswith(f"{TEXT}\n\n{TEXT}")
    assert main_text(f'<main class="widget"><p>{TEXT}</p></main>') == TEXT


def test_articles_of_others_stay_beside():
    others = f"<article><p>{TEXT}</p></article>" * 9
    for part in ('id="comments"', 'class="related-posts"', 'class="sidebar-left"'):
        for text in (f"<article><p>{TEXT}</p><p>{TEXT}</p></article>", f"<p>{TEXT}</p><p>{TEXT}</p>"):
            assert main_text(f"{text}<div {part}>{others}</div>") == f"{TEXT}\n\n{TEXT}", part


def test_odd_pages(spark):
    deep = "<div>" * 5000 + TEXT
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, deep), (None, "plain"), (5, '<a href="' * 500)],
                                  "page_id long, html string")
    found = {r.page_id: r.text for r in with_main_text(pages, "page_id").collect()}
    assert (found[1], found[2], found[4]) == ("", "", TEXT) and len(found) == 6


def test_rules_before_models(spark):
    urls = ["https://Www.A.NET/x?q#f", "http://example.net/en/1", "http://a.example.com/de/", "http://b.org/fr/x", None,
            "no scheme", "ftp://x.org", "http://notnet/", "http://example.net", "://"]
    got = [tuple(r)[1:5] for r in judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
           .orderBy("page_id").collect()]
    assert [g[:3] for g in got] == [
        ("www.a.net", "/x", "net/"), ("example.net", "/en/1", "example.net/en/"), ("a.example.com", "/de/", "example.com/de/"),
        ("b.org", "/fr/x", "org/fr/"), ("", "", None), ("", "", None), ("x.org", "", None), ("notnet", "/", None),
        ("example.net", "", None), ("", "", None)]
    assert [g[3] for g in got][:6] == ["block", "allow", "block", "allow", "allow", "allow"]


def test_models_tell_unknown_urls_apart(spark):
    rows = [(i, f"http://{'casino' if i % 2 else 'library'}{i}.{'bad' if i % 2 else 'good'}/{'win' if i % 2 else 'book'}/{i}")
            for i in range(300)] + [(1000, "http://casino.example/win/1"), (1001, "http://library.example/book/1")]
    rules = (("bad", "/", "block"), ("good", "/", "allow"))
    got = judged(spark.createDataFrame(rows, "page_id long, url string"), rules).where("page_id >= 1000").orderBy("page_id")
    assert [r.verdict for r in got.collect()] == ["block", "allow"]
    assert judged(spark.createDataFrame([], "page_id long, url string")).count() == 0
