"""Synthetic HTML pages modeled on common site builders. Each text block starts with its label, KEEP or DROP."""

from tests.llm.corpus import generate_text

_TITLE, _SHORT, _LONG = (
    f"KEEP {generate_text(num_words, num_words)}" for num_words in (5, 14, 80)
)
_LABEL, _NOTE, _REMARK = (
    f"DROP {generate_text(num_words, num_words, 'bb')}" for num_words in (1, 16, 60)
)
_LINKS = f'<li><a href="/x">{_LABEL}</a></li>' * 5
_BODY = f"<p>{_LONG}</p><p>{_SHORT}</p><h2>{_TITLE}</h2><p>{_LONG}</p>"

LAYOUTS = {
    "a blog theme": f"""<div id="page" class="site"><a class="skip-link screen-reader-text" href="#c">{_LABEL}</a>
        <header id="masthead"><p class="site-title">{_LABEL}</p><nav><ul>{_LINKS}</ul></nav></header>
        <div id="primary" class="content-area"><main class="site-main">
        <article class="post-7 post type-post hentry category-social-media tag-advertising">
        <header class="entry-header"><h1 class="entry-title">{_TITLE}</h1></header>
        <div class="entry-content">{_BODY}</div></article><div id="comments" class="comments-area"><ol>
        <li class="comment"><p>{_REMARK}</p></li></ol></div></main></div>
        <aside id="secondary" class="widget-area"><ul>{_LINKS}</ul></aside><footer>{_NOTE}</footer></div>""",
    "a page builder": f"""<header><ul>{_LINKS}</ul></header><main><div class="builder-section">
        <div class="builder-widget builder-widget-heading"><div class="builder-widget-container"><h1>{_TITLE}</h1></div>
        </div><div class="builder-widget builder-widget-post-content"><div class="builder-widget-container">{_BODY}
        </div></div></div></main><footer><p>{_NOTE}</p></footer>""",
    "a manual": f"""<div class="grid-for-nav"><nav class="nav-side"><ul>{_LINKS * 4}</ul></nav>
        <section class="nav-content-wrap"><div class="nav-content"><div role="navigation"><ul>{_LINKS}</ul></div>
        <div role="main" class="document"><section id="setup"><h1>{_TITLE}</h1>{_BODY}<div class="admonition note">
        <p>{_SHORT}</p></div><div class="highlight"><pre>{_SHORT}</pre></div></section></div>
        <footer><p>{_NOTE}</p></footer></div></section></div>""",
    "a newspaper": f"""<div class="consent-wall"><p>{_REMARK}</p><button>ok</button></div><header><ul>{_LINKS}</ul>
        </header><main><article><h1 class="article__headline">{_TITLE}</h1><p class="article__lead">{_SHORT}</p>
        <div class="article__body"><p>{_LONG}</p><div class="ad ad--inline">{_LABEL}</div><p>{_LONG}</p>
        <aside class="read-also"><a href="/y">{_NOTE}</a></aside><p>{_SHORT}</p></div></article>
        <section class="most-read"><h2>{_LABEL}</h2><ol>{_LINKS}</ol></section></main><footer>{_NOTE}</footer>""",
    "utility classes": f"""<div class="flex h-16 items-center"><ul class="flex gap-4">{_LINKS}</ul></div>
        <div class="mx-auto max-w-3xl"><h1 class="text-4xl font-bold">{_TITLE}</h1><div class="prose prose-lg">{_BODY}
        </div></div><div class="mt-12 border-t text-sm text-gray-500">{_LABEL} © <a href="/p">{_LABEL}</a></div>""",
    "an encyclopedia": f"""<div id="content" role="main"><h1 id="firstHeading">{_TITLE}</h1><div id="bodyContent">
        <div class="parser-output"><p>{_LONG}</p><div id="toc" role="navigation"><ul>{_LINKS}</ul></div>{_BODY}
        <dl><dt>{_TITLE}</dt><dd>{_SHORT}</dd></dl><div role="navigation" class="navbox"><ul>{_LINKS}</ul></div></div>
        </div></div><div id="panel"><ul>{_LINKS}</ul></div><div id="footer"><ul><li>{_NOTE}</li></ul></div>""",
    "a hosted blog": f"""<div class="header-outer"><h1 class="title"><a href="/">{_LABEL}</a></h1></div>
        <div class="main section" id="main"><div class="widget Blog"><div class="post hentry">
        <h3 class="post-title entry-title">{_TITLE}</h3><div class="post-body entry-content">{_LONG}<br><br>{_LONG}
        </div><div class="post-footer">{_LABEL}</div></div><div class="comments"><p>{_REMARK}</p></div></div></div>
        <div class="sidebar section"><div class="widget Profile">{_NOTE}</div></div>""",
    "paid content": f"""<nav><ul>{_LINKS}</ul></nav><main><article><h1>{_TITLE}</h1><p>{_LONG}</p>
        {f'<p class="paywall">{_LONG}</p>' * 4}</article><div class="paywall-offer"><p>{_NOTE}</p><button>ok</button>
        </div></main><footer>{_NOTE}</footer>""",
    "a short post with a long thread": f"""<div class="navbar"><ul>{_LINKS}</ul></div><div class="container">
        <div class="post"><h1>{_TITLE}</h1><p>{_SHORT}</p></div><div class="thread">
        {f'<div class="reply"><a href="/u">{_LABEL}</a><p>{_REMARK}</p></div>' * 25}</div></div>""",
    "roles instead of tags": f"""<div role="banner"><p>{_NOTE}</p></div><div role="navigation"><ul>{_LINKS}</ul></div>
        <div role="main"><div role="article"><h1>{_TITLE}</h1>{_BODY}</div></div>
        <div role="complementary"><p>{_REMARK}</p></div><div role="contentinfo">{_NOTE}</div>""",
    "a recipe": f"""<header><ul>{_LINKS}</ul></header><main><article class="recipe"><h1>{_TITLE}</h1><p>{_SHORT}</p>
        <section class="ingredients"><h2>{_TITLE}</h2><ul>{f"<li>{_TITLE}</li>" * 8}</ul></section>
        <section class="steps"><ol>{f"<li><p>{_SHORT}</p></li>" * 6}</ol></section></article>
        <section class="comments"><p>{_REMARK}</p></section></main><footer>{_NOTE}</footer>""",
    "a plain homepage": f"""<body><center><a href="/">{_LABEL}</a> | <a href="/b">{_LABEL}</a></center><hr>
        <h1>{_TITLE}</h1>{_BODY}<hr><address>{_NOTE}</address></body>""",
}
