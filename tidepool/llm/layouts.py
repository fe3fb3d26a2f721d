"""Made-up web pages whose main text is known, to train the page classifier.

Pages are put together at random from the parts that public sites have, with
and without telling tags and names. An element with data-main holds main text;
one with data-other inside it doesn't. The words mean nothing: the classifier
sees structure only.
"""

from __future__ import annotations

from random import Random

SYLLABLES = "ka lo mi ten ra su vo ner pi dal go shi ba rel".split()


def words(r: Random, low: int, high: int) -> str:
    made = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(low, high))]
    return " ".join(w + r.choice(["", "", "", "", "", ",", "."]) for w in made).capitalize() + r.choice(["", "."])


def named(r: Random, tags: str, names: str, inner: str, mark: str = "") -> str:
    """An element with one of the tags; a plain one mostly has one of the names."""
    tag = r.choice(tags.split())
    name = r.choice(names.split()) if tag not in ("div", "section", "td") or r.random() < 0.93 else r.choice(SYLLABLES)
    shown = r.random() < (0.95 if tag in ("div", "section", "p", "ul") else 0.4)
    attribute = f' {r.choice(["class", "class", "id"])}="{r.choice(["", "", "c-", "site-", "js-"])}{name}"' if shown else ""
    return f"<{tag}{attribute}{mark}>{inner}</{tag}>"


def links(r: Random, low: int = 2, high: int = 9) -> str:
    made = [f'<a href="/x">{words(r, 1, r.choice([1, 2, 8]))}</a>' for _ in range(r.randint(low, high))]
    return r.choice([lambda: "<ul>" + "".join(f"<li>{a}</li>" for a in made) + "</ul>", lambda: " | ".join(made), lambda: "".join(made)])()


def text(r: Random, longest: int) -> str:
    inner = words(r, 1, r.choice([3, 12, 60, longest]))
    return inner if r.random() < 0.85 else f'{inner} <a href="/y">{words(r, 1, 4)}</a> <b>{words(r, 1, 9)}</b>'


def advert(r: Random) -> str:
    return named(r, "div div aside p section", "ad ads advert ad-slot advertisement banner promo sponsored ad-box", text(r, 25), " data-other")


def story(r: Random) -> str:
    """The main text, sometimes with foreign parts inside."""
    title = f"<h1>{words(r, 1, 12)}</h1>"
    parts = [r.choice([title, title, title, f"<header>{title}<p>{words(r, 2, 8)}</p></header>", ""])]
    for _ in range(r.choice([1, 2, 3, 6, 15, 30])):
        kind = r.random()
        if kind < 0.8:
            parts.append(f"<p>{text(r, 150)}</p>")
        elif kind < 0.85:
            parts.append(f"<h{r.randint(2, 4)}>{words(r, 1, 8)}</h2>")
        elif kind < 0.89:
            parts.append("<ul>" + "".join(f"<li>{text(r, 25)}</li>" for _ in range(r.randint(1, 6))) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote><p>{text(r, 40)}</p></blockquote>")
        elif kind < 0.94:
            parts.append("<table>" + "".join(f"<tr><td>{words(r, 1, 4)}</td><td>{words(r, 1, 4)}</td></tr>" for _ in range(r.randint(1, 5))) + "</table>")
        elif kind < 0.97:
            parts.append(advert(r))
        else:
            parts.append(named(r, "div aside", "related share social share-buttons related-posts newsletter", links(r), " data-other"))
    inner = "".join(parts)
    plain = "article-body content main-content post post-content entry-content story article text content-body"
    return r.choice([
        lambda: f"<article data-main>{inner}</article>", lambda: named(r, "article main", plain, inner, " data-main"),
        lambda: named(r, "div section", plain, inner, " data-main"),
        lambda: "<main>" + named(r, "div article section", plain, inner, " data-main") + "</main>"])()


def comments(r: Random) -> str:
    made = "".join(named(r, "div li article p", "comment comment-body reply comment-text", f"<p>{text(r, 60)}</p>") for _ in range(r.randint(1, 8)))
    return named(r, "section div ol", "comments comment-list discussion reader-comments replies", f"<h3>{words(r, 1, 3)}</h3>{made}", " data-other")


def page(seed: int) -> str:
    r = Random(seed)
    maybe = lambda chance, make: make() if r.random() < chance else ""
    form = lambda: f'<form action="/s"><label>{words(r, 1, 6)}</label><input><p>{words(r, 2, 15)}</p></form>'
    notice = lambda: named(r, "div div section p", "cookie-notice notice consent cookie-banner alert popup disclaimer", f"<p>{text(r, 30)}</p>")
    side = lambda: named(r, "aside div section", "sidebar widget side-bar rail widget-area", f"<h3>{words(r, 1, 4)}</h3>" + r.choice([links(r), f"<p>{text(r, 50)}</p>"]))
    top = [maybe(0.6, lambda: named(r, "header div", "header site-header masthead top-bar", f"<p>{words(r, 1, 8)}</p>" + maybe(0.4, lambda: links(r)))),
           maybe(0.85, lambda: named(r, "nav nav div ul", "nav menu navigation navbar main-menu breadcrumbs", links(r))),
           maybe(0.4, notice), maybe(0.6, lambda: advert(r)), maybe(0.3, form), maybe(0.3, side)]
    end = [maybe(0.35, lambda: comments(r)), maybe(0.35, side), maybe(0.25, form), maybe(0.25, lambda: advert(r)), maybe(0.2, notice),
           maybe(0.25, lambda: named(r, "div section", "related related-posts more recommended", links(r))),
           maybe(0.9, lambda: named(r, "footer footer div", "footer site-footer copyright", r.choice([words(r, 2, 30), f"<p>{words(r, 2, 30)}</p>", links(r)])))]
    middle = story(r)
    if r.random() < 0.3:  # comments may also follow the text inside its element
        at = middle.rindex("</")
        middle = middle[:at] + comments(r) + middle[at:]
    body = "".join(top) + middle + "".join(end)
    return "<html><body>" + (named(r, "div", "wrapper container page site layout", body) if r.random() < 0.4 else body) + "</body></html>"
