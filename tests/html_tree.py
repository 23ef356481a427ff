"""A minimal element tree built with the standard library's HTML parser, used as a reference for the page scanner."""

from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "meta", "hr", "input", "link"}


class Element:
    def __init__(self, tag: str, classes: list[str]):
        self.tag = tag
        self.classes = classes
        self.children = []

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def find_all(self, tag: str, classes: str):
        """Yield matching descendants in document order. Multiple classes must match the element's class list exactly."""
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and (
                    classes in child.classes or classes.split() == child.classes
                ):
                    yield child
                yield from child.find_all(tag, classes)

    def field(self, tag: str, classes: str) -> str | None:
        return next(
            (element.text().strip() for element in self.find_all(tag, classes)), None
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", [])]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, (dict(attrs).get("class") or "").split())
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
