"""Hand-written page layouts held out from the labeller's training data. All content is synthetic."""

import html
from random import Random

from tests.llm.texts import generate_prose

LAYOUTS = {
    "semantic": """<!doctype html><html><head><title>{short}</title><script>if (a < b) x = "</p>";</script></head>
        <body><header><h1><a href="/">{word}</a></h1><nav><ul>{items}</ul></nav></header><main><article><h1>{title}</h1>
        {first}<aside class="ad">{line}</aside>{rest}</article><section id="comments"><h2>3 comments</h2>
        <article class="comment"><b>{word}</b><p>{line}</p></article><article class="comment"><p>{long}</p></article>
        </section></main><aside><h3>{word}</h3><p>{long}</p></aside><footer><p>&copy; {line}</p></footer></body>""",
    "blog": """<body class="single has-sidebar"><div id="cookie-notice"><p>{line}</p><button>OK</button></div>
        <div id="topNav">{links}</div><div id="wrap"><div class="post hentry"><h1 class="entry-title">{title}</h1>
        <div class="entry-content">{first}{rest}</div><div class="share-buttons">{links}</div></div>
        <div class="comments-area"><ol><li class="comment"><div class="author">{word}</div><p>{long}</p>
        <li class="comment"><div class="author">{word}</div><p>{line}</p></ol><form><p>{line}</p><textarea>x</textarea>
        </form></div></div><div id="sidebar"><div class="widget"><ul>{items}</ul></div></div>
        <div id="footer">{line}</div>""",
    "unnamed": """<body><div class="c1"><ul>{items}</ul></div><div class="c2"><div class="c3">
        <h1>{title}</h1>{first}{rest}</div><div class="c4"><h3>{word}</h3><ul>{items}</ul></div></div>
        <div class="c5">{links}<br>{short}</div></body>""",
    "table": """<BODY><TABLE><TR><TD colspan=2>{links}</TD></TR><TR><TD width=120><UL>{items}</UL><TD><H1>{title}</H1>
        {first}{rest}</TD></TR><TR><TD colspan=2><FONT size=1>&copy; {short}</FONT></TD></TR></TABLE></BODY>""",
    "unnamed comments": """<div class="k9">{links}</div><div class="q1"><div class="q2">
        <h1>{title}</h1>{first}{rest}</div>
        <div class="q3"><h3>{word}</h3><div class="q4"><div>{word}</div><p>{line}</p><a href="#">{word}</a></div>
        <div class="q4"><div>{word}</div><p>{long}</p><a href="#">{word}</a></div></div></div>
        <div class="z">{short}</div>""",
    "inside a form": """<form id="aspnetForm"><div class="header">{links}</div><div id="content"><h1>{title}</h1>{first}
        <div class="advert">{line}</div>{rest}</div><div class="footer">{line}</div></form>""",
    "main only": """<header><div>{short}</div></header><nav>{links}</nav><main><h1>{title}</h1>{first}{rest}</main>
        <aside><p>{long}</p><p>{long}</p></aside><div role="dialog"><p>{long}</p></div><footer>{line}</footer>""",
    "split article": """<div class="menu">{links}</div><div class="story"><h1>{title}</h1><div class="part">{first}
        </div><div class="promo"><p>{line}</p></div><div class="part">{rest}</div></div>
        <div class="foot">{line}</div>""",
    "headed article": """<nav>{links}</nav><article><header><h1>{title}</h1></header><section>{first}</section>
        <section>{rest}</section><footer>{links}</footer></article><footer>{line}</footer>""",
    "long thread": """<nav>{links}</nav><div id="main"><div class="article"><h1>{title}</h1>{first}{rest}</div>
        <div id="comments">"""
    + '<div class="comment"><span class="by">{word}</span><p>{long}</p><p>{long}</p></div>'
    * 20,
    "wrapped paragraphs": """<div class="a1">{links}</div><div class="a2"><h1>{title}</h1>{wrapped}</div>
        <div class="a3"><ul>{items}</ul></div><div class="a4">&copy; {short}</div>""",
    "misleading wrapper": """<body class="page-sidebar-right comments-open"><div class="nav">{links}</div>
        <div class="content-sidebar-wrap"><article><h1>{title}</h1>{first}{rest}</article><div class="sidebar">
        <p>{long}</p></div></div><div class="footer">{line}</div></body>""",
    "unnamed notices": """<div><p>{long}</p><button>{word}</button></div><div>{links}</div><div><div><h1>{title}</h1>
        {first}{rest}</div><div><h3>{word}</h3><p>{long}</p></div></div><div><p>{line}</p></div>""",
    "bare": "<h1>{title}</h1>{first}{rest}",
}


def generate_page(layout: str, rng: Random) -> tuple[str, list[str]]:
    """Generate a page and return its HTML and the text blocks of its article."""
    title = generate_prose(rng, rng.randint(3, 9))
    paragraphs = [
        generate_prose(rng, rng.choice([3, 20, 40, 70, 120]))
        for _ in range(rng.randint(3, 9))
    ]
    html_paragraphs = [f"<p>{html.escape(text)}</p>" for text in paragraphs]
    links = [f'<a href="/{i}">{generate_prose(rng, 2)}</a>' for i in range(5)]
    page = LAYOUTS[layout].format(
        title=title,
        first="".join(html_paragraphs[:2]),
        rest="".join(html_paragraphs[2:]),
        wrapped="".join(
            f"<div><div>{paragraph}</div></div>" for paragraph in html_paragraphs
        ),
        links=" | ".join(links),
        items="".join(f"<li>{link}</li>" for link in links),
        **{
            name: generate_prose(rng, n_words)
            for name, n_words in {"word": 1, "short": 6, "line": 15, "long": 45}.items()
        },
    )
    return page, [title, *paragraphs]
