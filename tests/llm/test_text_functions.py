"""Functions on single texts against brute force; all inputs are made up for the tests."""

import html
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from reelsync.llm import fingerprints, pages, personal_data, quality, secrets, simhash, tokens
from reelsync.llm.queries import ranks_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = ["", " ", "\n\n", "a", "word " * 300, "é ü x y 漢字 🙂", "a" * 50_000, "\x1cfield\x1f sep", "İstanbul ſK"]


def random_texts(pieces, count=2000, size=40, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(pieces, k=size)) for _ in range(count)]


def digits(text):
    return [int(c) for c in text if c in "0123456789"]


def luhn(number):
    total = 0
    for at, digit in enumerate(reversed(number)):
        total += digit if at % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def test_plain_personal_data_equals_the_patterns():
    def expected(text):
        find = lambda pattern: re.finditer(pattern, text)
        return ([("email", *m.span()) for m in find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")]
                + [("ip", *m.span()) for m in find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)") if all(int(p) <= 255 for p in m[0].split("."))]
                + [("card", *m.span()) for m in find(r"[0-9]([\x20-]?[0-9])+") if 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
                + [("phone", *m.span()) for m in find(r"\+[0-9][\x20().0-9-]+[0-9]") if 8 <= len(digits(m[0])) <= 15])

    pieces = ["a", "B.", "@", "_", "-", ".", "1", "23", "255", " ", "+", "(", "4111111111111111", "%", "x@y.z"]
    for text in random_texts(pieces) + ODD_TEXTS[:-3]:
        assert personal_data.find_plain(text) == expected(text), text


@pytest.mark.parametrize("text, found", [
    ("mail john (at) mail [dot] com now", ("email", "john (at) mail [dot] com")),
    ("write to anna at example dot org.", ("email", "anna at example dot org")),
    ("bob@еxample.com", ("email", "bob@еxample.com")),
    ("card ４１１１ 1111 1111 1111", ("card", "４１１１ 1111 1111 1111")),
    ("plus four nine one seven two five five five one two three", ("phone", "plus four nine one seven two five five five one two three")),
    ("call plus 49 one seven two 555 one two three today", ("phone", "plus 49 one seven two 555 one two three")),
    ("host one nine two dot one six eight dot zero dot 17 is up", ("ip", "one nine two dot one six eight dot zero dot 17")),
    ("ask john (at) example dot com", ("email", "john (at) example dot com")),
    ("ask john at example (dot) com", ("email", "john at example (dot) com")),
    ("ask: anna dot lee at example dot org", ("email", "anna dot lee at example dot org")),
])
def test_disguised_personal_data_maps_back_to_the_source(text, found):
    assert [(kind, text[a:b]) for kind, a, b in personal_data.Transducer().find_disguised(text)] == [found]


def test_ordinary_prose_is_no_disguise():
    assert not personal_data.Transducer().find_disguised("Meet us at noon (at the gate). One or two dots. " * 50)
    assert not personal_data.Transducer().find_disguised("Look at example.com, one of two polka dot shops, plus 10 000 000 more. " * 50)


def test_known_secrets_equal_the_patterns():
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def expected(text):
        spans = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        return sorted(spans, key=lambda span: (span[1], secrets.KINDS.index(span[0])))

    pieces = ["token", "PassWord", "api_key", "=", ":", " ", '"', "'", "abcdef012345", "AKIA", "XYZ12345", "g", "İ", "\n"]
    for text in random_texts(pieces) + ODD_TEXTS:
        assert [span for span in secrets.find_secrets(text) if span[0] != "literal"] == expected(text), text


def test_constants_carry_secrets_to_sensitive_names():
    text = 'K = "Zx81hdkA02kdLq"\nalias = K\ndb_password = alias\ncolor = "Qm73hdkA02kdLp"\n'
    assert [(kind, text[a:b]) for kind, a, b in secrets.find_secrets(text)] == [("literal", "Zx81hdkA02kdLq")]
    assert secrets.redacted(text) == text.replace("Zx81hdkA02kdLq", "[secret]")
    assert secrets.redacted('{"token": "a1b2c3d4e5f6g7"}') == '{"token": "[secret]"}'
    assert secrets.redacted(None) is None


@pytest.mark.parametrize("text", ODD_TEXTS + random_texts(["a b", "b a", "\n", "#", "*x", " ", "\t"], 300))
def test_quality_measures_by_brute_force(text):
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    hit = {at + k for at, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)} if len(words) < 400 else None
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, *_ = quality.measure(text)
    assert (n_words, word_chars) == (len(words), sum(map(len, words)))
    assert n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    assert n_dup_lines == sum(line in lines[:at] for at, line in enumerate(lines))
    assert hit is None or n_repeat_words == len(hit)


def test_binomial_tail_is_exact():
    from math import comb
    for n, p in ((1, 0.3), (20, 0.05), (90, 0.4)):
        for k in range(n + 1):
            exact = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
            assert quality.binomial_tail(k, n, p) == pytest.approx(exact, abs=1e-10)


def test_tokens_equal_the_tokenizers_library():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.no_truncation()
    whole.no_padding()
    with open(ranks_file(), "rb") as file:
        codec = tokens.Codec(file.read(), memory=50)
    pieces = ["the ", "word", " ", "\n", "  ", "'s", "é", "漢", "🙂", "<|endoftext|>", "12", "!!", " ", "a long passage that is shared by texts. " * 60]
    for text in random_texts(pieces, 300, 60) + ODD_TEXTS:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == whole.decode(ids, skip_special_tokens=False) == text
    assert codec.encode(None) == b""


def test_fingerprint_agreement_estimates_generalised_jaccard():
    from collections import Counter
    draw, sampler = random.Random(3), fingerprints.Sampler(512)
    for _ in range(20):
        one, other = ([f"w{int(draw.expovariate(0.05))}" for _ in range(300)] for _ in range(2))
        other[:draw.randrange(300)] = one[:150]
        a, b = Counter(one), Counter(other)
        exact = (a & b).total() / (a | b).total()
        assert fingerprints.likeness(*(sampler.fingerprint(" ".join(words)) for words in (one, other))) == pytest.approx(exact, abs=0.12)


@pytest.mark.parametrize("text", ODD_TEXTS + random_texts(["The ", "cat\t", "Sat ", "ON ", "a"], 200))
def test_simhash_by_brute_force(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == expected

@pytest.mark.parametrize("before, after", [
    ("password: str = ", ""), ("const password: string = ", ";"), ("val password: String? = ", ""),
    ("password: Optional[str] = ", ""), ("password: str | None = ", ""), ("let token: Map<string, string> = ", ""),
    ('config["password"] = ', ""), ("os.environ['DB_PASSWORD'] = ", ""), ('config["db"]["password"]= ', ""),
])
def test_typed_and_keyed_targets_hold_secrets(before, after):
    literal = "Zx81hdkA02kdLq"  # made up for the test
    assert secrets.redacted(f'{before}"{literal}"{after}') == f'{before}"[secret]"{after}'


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div>%s<div id="comments"><p>First!</p></div><footer>&copy; us</footer></body></html>"""


def test_article_text_without_what_stands_beside_it():
    page = PAGE % ("<article><h1>Tom &amp;\n Ann</h1><p>One<br>two <b>bold</b><p>Three &lt;tags&gt;<script>x='</p>'</script>"
                   "<form><input><button>Send</button></form><aside>See also</aside><ul><li>a<li>b</ul></article>")
    assert pages.main_text(page) == "Tom & Ann\n\nOne two bold\n\nThree <tags>\n\na\n\nb"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""
    assert pages.main_text("just text &eacute;") == html.unescape("just text &eacute;")


@pytest.mark.parametrize("layout", ["<article class='post no-sidebar'>%s</article>", "<div class='content with-sidebar'>%s</div>",
                                    "<div class='sidebar-right'><article>%s</article></div>", "<div class='side-by-side'>%s</div>"])
def test_class_names_alone_never_drop_the_article(layout):
    text = "A long article about rivers. " * 5
    assert pages.main_text(PAGE % (layout % f"<p>{text}</p><div class='share-buttons'>Share this</div>")) == text.strip()


def test_wrapper_finds_unmarked_articles_and_templates():
    layout = '<body><div class="x1"><a href=/>Home</a></div><div class="x2"><h2>%s</h2><p>%s</p>%s</div><div class="x3">All from Acme</div></body>'
    made = [layout % (f"Title {n}", f"Body {n} " * (n + 3), "<table><tr><td>cell</table>" * (n % 2)) for n in range(6)]
    wrapper = pages.wrapper_of(made[0])
    for page in made[1:]:
        wrapper = pages.merged(wrapper, pages.wrapper_of(page))
    main, template = pages.reading_guide(wrapper)
    assert main == "/body/div.x0" or main.startswith("/body")
    text = pages.main_text(made[1], main, template)
    assert text.startswith("Title 1\n\nBody 1") and "cell" in text and "Home" not in text


def test_linked_headings_and_outlying_parts_of_unmarked_articles_stay():
    layout = ('<body><div class="top"><a href=/>Home</a></div><div class="x"><h2><a href=/%d>Title %d</a></h2><p>%s</p></div>'
              '<div class="y"><p>Afterword %d</p></div><div class="z">All from Acme</div></body>')
    made = [layout % (n, n, f"Body {n} " * 20, n) for n in range(4)]
    wrapper = pages.wrapper_of(made[0])
    for page in made[1:]:
        wrapper = pages.merged(wrapper, pages.wrapper_of(page))
    text = pages.main_text(made[1], *pages.reading_guide(wrapper))
    assert text == "Title 1\n\n" + ("Body 1 " * 20).strip() + "\n\nAfterword 1"
    assert pages.main_text('<p>Seen <span class="hidden">not</span> here</p>') == "Seen here"


@pytest.mark.parametrize("drawn", ["<svg/>", "<svg class='i' />", "<svg><path d='M0'/><title>Icon</title></svg>", "<svg><path>",
                                   "<math/>", "<object data='x'>", "<canvas>", "<iframe src='/x'></iframe>"])
def test_drawings_never_swallow_the_article(drawn):
    page = PAGE % f"<article><p>One</p><p>Two {drawn}</p><p>Three</p><p>Four <svg></svg></p></article>"
    assert pages.main_text(page) == "One\n\nTwo\n\nThree\n\nFour"


@pytest.mark.parametrize("holder", ["article", "div"])
def test_articles_are_found_whole_without_what_all_pages_repeat(holder):
    draw = random.Random(holder)
    prose = lambda: " ".join(f"w{draw.randrange(900)}" for _ in range(draw.randrange(3, 40)))
    articles = [[prose() for _ in range(draw.randrange(1, 9))] for _ in range(30)]
    articles[4] = articles[5] = articles[6]  # copies are no template
    layout = f"<body><div><{holder}><h1>%s</h1><p>Sign up to our letter</p>%s<p>All rights kept</p></{holder}></div></body>"
    made = [layout % (article[0], "".join(f"<p>{text}</p>" for text in article[1:])) for article in articles]
    wrapper = pages.wrapper_of(made[0])
    for page in made[1:]:
        wrapper = pages.merged(wrapper, pages.wrapper_of(page))
    guide = pages.reading_guide(wrapper)
    assert [pages.main_text(page, *guide).split("\n\n") for page in made] == articles


def test_long_texts_without_plain_word_ends_take_linear_time():
    codec = tokens.Codec(open(ranks_file(), "rb").read(), memory=100_000)
    text = "Anfang der Zeile " + "für é " * 400_000
    began = time.process_time()
    ids = codec.encode(text)
    assert time.process_time() - began < 10
    assert ids == codec.encode_whole(text.encode()) and codec.decode(ids) == text
    for at in range(400):
        codec.encode(f"chunk {at} " * 300)
    assert codec.held == sum(len(chunk) + len(ids) for chunk, ids in codec.known.items()) <= 100_000


# the secrets below are made up for the test
@pytest.mark.parametrize("text", [
    'db_password = os.getenv("X", "{}")', 'db_pwd = read("key", default="{}")', 'password = ("{}")', 'password = """{}"""',
    '<add key="db.password" value="{}"/>', "db_pwd={}", 'K = "{}"\ndb_pwd = K',
    "db_pwd: dict[str, " + "list[tuple[int, str]], " * 20 + 'int] = "{}"'])
def test_literals_in_code_are_masked(text):
    assert secrets.redacted(text.format("Zx81hdkA02kdLq")) == text.format("[secret]")


@pytest.mark.parametrize("text", [
    "auth = request.headers.authorization", "token = self.client.fetch_token(user)", 'secret = config["client_secret"]',
    "password = user_password_value", "self.password = password", 'credentials = load_credentials("prod-eu-west-1")',
    'def connect(password: str = "", api_key=None): return Session(password=password, api_key=api_key)'])
def test_code_without_literals_stays(text):
    assert secrets.redacted(text) == text
