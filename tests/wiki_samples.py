"""Small hand-made wikis for the tests (invented pages)."""


def page(title, ns, pid, text, rev=None):
    rev_id = f"<id>{rev}</id>" if rev is not None else ""
    return (f"<page><title>{title}</title><ns>{ns}</ns><id>{pid}</id><revision>{rev_id}"
            f"<text>{text}</text></revision></page>")


# Twelve pages with hand-computed graph and ranks.
TWELVE = [
    page("Alpha", 0, 1, "[[Beta]] [[Gamma]] [[Beta]] [[Sink]]", rev=901),
    page("Beta", 0, 2, "[[Gamma]] [[Alpha|label]] [[Alpha#Top]]"),
    page("Gamma", 0, 3, "[[ Alpha ]] [[Gamma]] [[beta]] [[Leaf]]"),
    page("Source", 0, 4, "[[Orphan]]"),
    page("Orphan", 0, 5, "[[Chain]] [[Alpha]]"),
    page("Chain", 0, 6, "[[Alpha]] [[Moved]]"),
    page("Sink", 0, 7, "[[Nowhere]]"),
    page("Leaf", 0, 8, "No links here"),
    page("Moved", 0, 9, "#REDIRECT [[Alpha]]"),
    page("Talk", 1, 10, "[[Alpha]]"),
    page("C++", 0, 11, "[[Alpha]]"),
    page("Blank", 0, 12, "[[]]"),
]
