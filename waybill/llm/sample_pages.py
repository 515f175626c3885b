"""Made-up web pages with known main texts, to train the block labeller on.

Each part of a page stands in one of several usual elements and holds blocks as
they are usual there.  Words are made up, so that the labeller learns from
structure, lengths and a few words that are typical of a part.
"""

from __future__ import annotations

import random

ARTICLE = "article"
#: Elements that each part stands in, as tag, then .class or #id.
FRAMES = {
    ARTICLE: "article main article.post div.content div#content div.post-body div.entry-content section.article-body div.story td.text div#main div.text",
    "menu": "nav ul.menu div.navbar div#navigation div.breadcrumbs nav.main-menu div.nav div#menu",
    "header": "header div.header div#masthead div.top-bar div.site-title header.site-header",
    "footer": "footer div.footer div#footer div.site-info div.copyright div.legal footer.site-footer",
    "sidebar": "aside div.sidebar div#sidebar div.widget div.related section.recommended div.tags aside.side div.share",
    "notice": "div.notice div.cookie-banner div#consent div.alert div.popup section.newsletter div.gdpr div.cookies",
    "advert": "div.ad div.advert aside.sponsored div#banner div.ads div.promo div.advertisement section.ad",
    "form": "form div.signup form.search form#login div.subscribe form.contact",
    "comments": "section.comments div#comments ol.commentlist div.replies div.discussion div.comments section#comments",
}
#: Words typical of a part, in English, German, French and Spanish.
TYPICAL = {
    "menu": "home about contact login start kontakt accueil inicio next previous",
    "header": "welcome news magazine blog willkommen bienvenue bienvenido",
    "footer": "copyright © rights reserved privacy imprint impressum datenschutz mentions légales derechos reservados terms",
    "sidebar": "related popular recent share follow archive beliebt populaires recientes tags read more",
    "notice": "cookies accept consent we use please enable akzeptieren accepter aceptar browser",
    "advert": "advertisement sponsored buy now sale anzeige publicité publicidad offer free",
    "form": "email name password search submit subscribe suchen rechercher buscar newsletter",
    "comments": "reply comment says posted antworten répondre responder great thanks article",
}


class Writer:
    """Writes pages one after the other; the same seed gives the same pages."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pool = ["".join(self.random.choices("etaoinshrdlucmfwygpbvkäéñö", k=self.random.randint(2, 10))) for _ in range(4000)]

    def words(self, low: int, high: int, part: str = ARTICLE) -> str:
        n = int(low * (high / low) ** self.random.random())
        typical = TYPICAL.get(part, "").split()
        said = [self.random.choice(typical if typical and self.random.random() < 0.3 else self.pool) for _ in range(n)]
        text = " ".join(said).capitalize()
        return text + self.random.choice(["", ".", ".", "!", "?"])

    def framed(self, part: str, inner: str, plain: bool) -> str:
        """``inner`` in an element of its part; on plain pages some elements say nothing about it."""
        frame = "div.x" + self.random.choice(self.pool) if plain and self.random.random() < 0.4 else self.random.choice(FRAMES[part].split())
        tag, mark, name = frame.partition("#") if "#" in frame else frame.partition(".")
        kind = {"#": f' id="{name}"', ".": f' class="{name}"'}.get(mark, "")
        return f"<{tag}{kind}>{inner}</{tag}>"

    def article(self, kept: list[str], long: bool, plain: bool) -> str:
        def block(tag: str, low: int, high: int) -> str:
            kept.append(self.words(low, high))
            return f"<{tag}>{kept[-1]}</{tag}>"

        out = [block("h1", 1, 15)] if self.random.random() < 0.85 else []
        for _ in range(self.random.randint(40, 120) if long else self.random.randint(1, 14)):
            kind = self.random.random()
            if kind < 0.72:
                out.append(block("p", 1, 150))
            elif kind < 0.8:
                out.append(block("h2", 1, 8))
            elif kind < 0.88:
                out.append("<ul>" + "".join(block("li", 1, 20) for _ in range(self.random.randint(1, 5))) + "</ul>")
            elif kind < 0.96:
                out.append(block(self.random.choice(["blockquote", "pre", "div", "td", "figcaption"]), 1, 60))
            else:
                part = self.random.choice(["advert", "sidebar", "notice", "form"])
                out.append(self.framed(part, self.other(part), False))
        return self.framed(ARTICLE, "".join(out), plain)

    def other(self, part: str) -> str:
        """Blocks of any part but the article."""
        out = []
        for _ in range(self.random.randint(1, 8 if part in ("menu", "comments", "sidebar") else 3)):
            link = f'<a href="/">{self.words(1, 4, part)}</a>'
            if part == "menu" or part in ("sidebar", "footer", "header") and self.random.random() < 0.5:
                out.append(f"<li>{link}</li>")
            elif part == "comments":
                said = f"<b>{self.words(1, 2, part)}</b><p>{self.words(1, 80, part)}</p>{link if self.random.random() < 0.5 else ''}"
                out.append(self.random.choice(['<div class="comment">{}</div>', "<li>{}</li>", '<article class="comment">{}</article>', "{}"]).format(said))
            elif part == "form":
                out.append(f"<label>{self.words(1, 4, part)}</label><input>")
            else:
                out.append(self.random.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>"]).format(self.words(1, 40, part)))
        return f"<ul>{''.join(out)}</ul>" if out[0].startswith("<li") else "".join(out)

    def page(self) -> tuple[str, set[str]]:
        """A page and the texts of the blocks that belong to its article."""
        kept: list[str] = []
        plain, long = self.random.random() < 0.3, self.random.random() < 0.06
        part = lambda name: self.framed(name, self.other(name), plain)
        before = [part(p) for p in ("header", "menu", "notice", "advert", "form", "sidebar") if self.random.random() < 0.45]
        after = [part(p) for p in ("advert", "sidebar", "comments", "form", "notice", "footer") if self.random.random() < 0.45]
        self.random.shuffle(before)
        body = "".join([*before, self.article(kept, long, plain) if self.random.random() < 0.97 else "", *after])
        for _ in range(self.random.randrange(3)):
            body = f'<div class="{self.random.choice(["wrapper", "page", "container", "row", "site", self.random.choice(self.pool)])}">{body}</div>'
        return f"<html><body>{body}</body></html>", set(kept)
