"""Web pages made up for training: random words in the layouts that sites use, with their article known.

The words mean nothing; only the elements, their names and their proportions
matter to the model that learns from these pages.
"""

from __future__ import annotations

import random

MENU = "nav menu navbar navigation breadcrumb breadcrumbs toc topbar tabs pagination pager".split()
SIDE = "sidebar aside widget rail secondary related recommended popular trending more links tags archive".split()
ADS = "ad ads advert advertisement banner sponsor sponsored promo promotion".split()
NOTICE = "cookie consent notice alert gdpr popup modal overlay newsletter subscribe signup paywall message".split()
TALK = "comments comment replies reply discussion disqus responses thread respond".split()
TOP = "header masthead site top branding logo".split()
END = "footer bottom copyright legal colophon credits".split()
SOCIAL = "share sharing social follow buttons toolbar".split()
STORY = "article content post entry story main text body page single blog news".split()


class Maker:
    """Makes pages. The attribute data-is tells what an element is: article text (yes), other (no), or both (part)."""

    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        n = int(low * (high / low) ** self.r.random())
        out = ["".join(self.r.choice("aeioubcdfglmnprst") for _ in range(self.r.randint(2, 9))) for _ in range(n)]
        text = " ".join(w + self.r.choice(["", "", "", "", ",", "."]) for w in out)
        return text.capitalize() + self.r.choice([".", ".", ""])

    def named(self, tags: list[str], names: list[str], inner: str, kind: str) -> str:
        tag, r = self.r.choice(tags), self.r
        name = "-".join(r.sample(names, 1) + r.sample(["box", "wrap", "area", "block", "list", "inner", "item"], r.random() < 0.4))
        plain = tag in ("nav", "aside", "header", "footer", "article", "main", "form")
        attribute = "" if plain and r.random() < 0.6 else f' {r.choice(["class", "class", "id"])}="{name}"'
        return f"<{tag}{attribute} data-is={kind}>{inner}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/x">{self.words(1, 5)}</a>' for _ in range(self.r.randint(low, high))]
        shape = self.r.choice(["ul", "plain", "p"])
        if shape == "ul":
            return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        return "".join(f"<p>{i}</p>" for i in items) if shape == "p" else " | ".join(items)

    def chrome(self, inside: bool = False) -> str:
        r = self.r
        say = lambda: r.choice([self.words(2, 40), f"<p>{self.words(2, 40)}</p>", f"<h3>{self.words(1, 5)}</h3><p>{self.words(3, 60)}</p>"])
        makers = [
            lambda: self.named(["div", "aside", "section"], SIDE, r.choice([self.links(2, 8), say() + self.links(1, 4)]), "no"),
            lambda: self.named(["div", "div", "section", "aside"], ADS, say(), "no"),
            lambda: self.named(["div", "section", "ol", "ul"], TALK, "".join(
                f'<{t} class="comment">{self.words(3, 80)}</{t}>' for t in [r.choice(["div", "li", "p"])] for _ in range(r.randint(1, 6))), "no"),
            lambda: self.named(["div", "section"], SOCIAL, self.links(2, 5), "no"),
            lambda: self.named(["form", "div"], NOTICE, f"<label>{self.words(1, 5)}</label><button>{self.words(1, 2)}</button>", "no"),
        ]
        if not inside:
            makers += [
                lambda: self.named(["nav", "nav", "div", "ul"], MENU, self.links(3, 10), "no"),
                lambda: self.named(["div", "section", "dialog"], NOTICE, say() + f"<button>{self.words(1, 2)}</button>", "no"),
            ]
        return r.choice(makers)()

    def story(self) -> str:
        r, out = self.r, []
        if r.random() < 0.85:
            out.append(f"<h1>{self.words(1, 14)}</h1>")
        for _ in range(int(30 ** r.random())):
            out.append(r.choices([
                lambda: f"<p>{self.words(1, 200)}</p>",
                lambda: f"<p><b>{self.words(1, 30)}<br><p>{self.words(1, 90)}</p>",
                lambda: f'<p>{self.words(4, 60)} <a href="/y">{self.words(1, 4)}</a> {self.words(2, 40)}</p>',
                lambda: f"<h2>{self.words(1, 8)}</h2>",
                lambda: "<ul>" + "".join(f"<li>{self.words(1, 25)}</li>" for _ in range(r.randint(2, 6))) + "</ul>",
                lambda: f"<blockquote>{self.words(4, 50)}</blockquote>",
                lambda: f"<div>{self.words(4, 120)}</div>",
                lambda: f"<pre>{self.words(3, 40)}</pre>",
                lambda: "<table>" + "".join(f"<tr><td>{self.words(1, 5)}</td><td>{self.words(1, 5)}</td></tr>" for _ in range(3)) + "</table>",
            ], [12, 3, 3, 2, 1, 1, 1, 0.3, 0.3])[0]())
        for _ in range(r.choice([0, 0, 0, 1, 2])):
            out.insert(r.randint(1, len(out)) if out else 0, self.chrome(inside=True))
        return "".join(out)

    def page(self) -> str:
        r = self.r
        body = self.named(["article", "article", "main", "div", "div", "section"], STORY, self.story(), "yes")
        for _ in range(r.choice([0, 0, 1, 2])):
            parts = [self.chrome() for _ in range(r.choice([0, 0, 1, 2]))] + [body]
            r.shuffle(parts)
            body = self.named(["div", "main", "section"], ["wrapper", "container", "layout", "row", "main", "site", "columns"], "".join(parts), "part")
        before = [self.chrome() for _ in range(r.choice([0, 1, 2, 3]))]
        after = [self.chrome() for _ in range(r.choice([0, 1, 2]))]
        if r.random() < 0.6:
            before.insert(0, self.named(["header", "header", "div"], TOP, self.words(1, 6) + self.links(0, 6), "no"))
        if r.random() < 0.8:
            after.append(self.named(["footer", "footer", "footer", "div"], END, self.words(2, 25) + r.choice(["", self.links(1, 6)]), "no"))
        return f"<html><head><title>x</title></head><body>{''.join(before)}{body}{''.join(after)}</body></html>"
