"""Edge-case rows appended to the sample tables. All data is synthetic, including the corrupt bytes.

Omitted columns are null. Each table's first column continues the sequence from the sample's maximum value.
"""

import gzip
import json
import zlib

from tests.support import utc

NOW_MS = 1_709_683_200_000
EMOJI = "\N{GRINNING FACE}"

URLS = [
    "HTTP://User:pw@Odd.Co.TEST:80/a/../b//c#x",  # Dummy credentials for testing.
    "http://odd.co.test/a/b/c/../../../../d?next=//x/../y",
    "http://odd.co.test/a//../b/./c/.../../",
    "http://odd.co.test:?q",
    "http://odd.co.test:21#only",
    "ftp://odd.co.test:21",
    "HTTPS://Odd.Co.TEST:443//a/../b#x",
    "\thttp://odd.co.test./line\nbreak \n",
    f"http://\N{LATIN CAPITAL LETTER E WITH ACUTE}cole.test/{EMOJI}",
    "http://co.test/",
    "http://test/",
    "http://../",
    "http://10.0.0.999./x",
    "http://a.b.unlisted/#frag?not-a-query",
    "http://user@/no-host",
    "http://odd.test:8o/",
    "http://[::1]/",
    "mailto:someone@odd.test",
    "",
]

_BASE_LOG = {
    "received_at": utc("2024-02-12 10:00"),
    "ts": utc("2024-02-12 09:59:59.999999"),
    "sub": "speak",
}
SERVICE_LOGS = [
    {"received_at": utc("2024-02-01")},
    _BASE_LOG
    | {
        "ts": utc("1969-12-31 23:59:59.5"),
        "uid": "",
        "sub": "",
        "appid": "",
        "sid": "",
    },
    _BASE_LOG
    | {
        "ts": utc("2024-03-01"),
        "uid": "edge",
        "sub": "a/b=c %",
        "appid": " Padded ",
        "units": -3,
    },
    *(_BASE_LOG | {"sub": name} for name in ["汉" * 100, "__HIVE_DEFAULT_PARTITION__"]),
    _BASE_LOG
    | {
        "uid": "refunded",
        "units": 4,
        "wait_ms": 1999,
        "upload_waits": [None, -1, 0, 249, 250],
    },
    _BASE_LOG
    | {
        "uid": "refunded",
        "units": -4,
        "wait_ms": -(2**31),
        "ts": utc("2024-02-12 20:00"),
    },
    _BASE_LOG
    | {
        "sid": "long" * 9,
        "uid": "u",
        "ret": 0,
        "appid": "汉字" * 3,
        "stime": "2024-02-30 10:00:00",
    },
    _BASE_LOG
    | {
        "sid": "s1",
        "uid": "u",
        "ret": 0,
        "rec_result": f"ab{EMOJI * 60}",
        "stime": "2024-02-29 23:59:59x",
    },
    _BASE_LOG | {"uid": "\N{BYTE ORDER MARK}marked", "rec_result": "汉" * 400},
    *(
        _BASE_LOG
        | {"sid": f"phrase{i}", "rec_result": text, "sub": "dictate", "ret": 7001}
        for i, text in enumerate(
            [
                "研究龖龘",
                "研究，龖 龘",
                "研究，，龖龘",
                "龖龘 研究 研究",
                "研究 研究龖龘",
                "dictate 7001",
            ]
        )
    ),
    _BASE_LOG
    | {
        "sid": "s2",
        "stat": {"b": None, "a": -(2**31), "B": 1},
        "caller": {},
        "upload_waits": [-(2**31)],
    },
    _BASE_LOG
    | {
        "uid": 'q"\\\t',
        "rec_result": "one\r\ntwo\tthree",
        "ret_list": " 1,+2,,-3,2147483648,0x1,\t,4\n,007",
    },
    _BASE_LOG
    | {
        "rec_result": "HTTP://A.test/x/../y, http://a.test/y tel:123 http://a.test:x/ http://a.test/y."
    },
    *(
        _BASE_LOG | {"client_ip": ip, "uid": "roamer"}
        for ip in [
            "255.255.255.255",
            "1.0.0.0",
            "0.1.2.3",
            "10.01.2.3",
            "10.1.2.256",
            "10.1.2.3\n",
            "200.0.0.7",
        ]
    ),
    *(
        _BASE_LOG | {"home_area": area}
        for area in [
            "8690",
            "0901-0130",
            "1-2-3-4-5",
            "12345",
            "",
            "77-0-5-1",
            "901-\n",
        ]
    ),
]


def _make_server_body(log: object, **overrides: object) -> bytes:
    return json.dumps(
        {"logInfo": {"comp": "GATE", "layer": "edge"}, "log": log} | overrides
    ).encode()


def _make_session_body(*call_logs: object, **overrides: object) -> bytes:
    return json.dumps(
        {"logs": [{"callName": "odd", "callLogs": list(call_logs)} | overrides]}
    ).encode()


_CLIENT_FIELDS = b'"uid":"u","app.id":"a","net.dns":1'
_BODIES_BY_SOURCE = {
    "server": [
        _make_server_body({"perf": {"perf": None, "error": "not its field"}}),
        _make_server_body({"perf": {"perf": 2**31}}),
        _make_server_body({"perf": {"perf": 1.0}}),
        _make_server_body(
            {"request": {"perf": -(2**31), "proc": None}}, logInfo={"comp": 7}
        ),
        _make_server_body({"request": {"error": True}}),
        _make_server_body({"proc": {"proc": 5}}),
        _make_server_body({"text": ""}, logInfo=[]),
        _make_server_body({"text": None}),
        _make_server_body({"attrs": {"nested": {"x": 1}}}),
        _make_server_body({"attrs": []}),
        _make_server_body({"Perf": {}}),
        _make_server_body({"text": "a", "attrs": {}}),
        _make_server_body({}),
        _make_server_body({"text": "a"}) + b" trailing",
        _make_server_body({"text": "a"}) + b"]",
        _make_server_body({"text": "a"}) + b",1",
        b" \n" + _make_server_body({"text": "padded"}) + b"\n",
        b'{"log":{"text":"\xff"}}',
        b'{"log":{"text":"a"},}',
        b"[" + _make_server_body({"text": "a"}) + b"]",
    ],
    "client": [
        b'{"UID":7,' + _CLIENT_FIELDS + b',"net.dns":2,"flag":null}',
        b"{" + _CLIENT_FIELDS + b',"Uid":null}',
        b"{" + _CLIENT_FIELDS + b',"net":null}',
        b"{" + _CLIENT_FIELDS + b',"flag":"true","other":1}',
        b"{"
        + _CLIENT_FIELDS
        + b',"net.link.wifi.ssid":null,"net.link.cell.carrier":""}',
        b"{" + _CLIENT_FIELDS + b',"net.link.wifi.ssid":"w","net.link.cell.carrier":3}',
        b'{"uid":"u","net.dns":"1"}',
        b"{}",
        b"null",
    ],
    "session": [
        _make_session_body(
            {"loglevel": 3, "extras": {"cost": None}}, {"extras": "none"}, callName=None
        ),
        _make_session_body({"loglevel": "info", "extras": {"cost": 5}}),
        _make_session_body({"loglevel": "info", "extras": {"cost": "1234567890"}}),
        _make_session_body({"loglevel": "info"}, None),
        _make_session_body({"loglevel": "info"}, "text"),
        _make_session_body(callLogs={}),
        b'{"logs":[1]}',
        b'{"logs":"[]"}',
    ],
    "web": [
        b"q=%E4%B8+%ff%FE&q=second&page=-0&price=0.00005",
        b"q&xq=1&q=a=b*~&page=+1&price=0.000050000000000000000000000000000000000000001",
        b"q=%EF%BF%BD%ef%bf%bd&page=2147483648&price=1.00015",
        b"q=100%&page=-2147483648&price=1.",
        b"q=%+1&price=" + b"9" * 40,
        b"q=+%09&page=1\n&price=-1",
        b"q=\xff",
    ],
    None: [
        b'{"a":1.0,"b":1e2,"c":123456789012345678901234567890123456789012345,"d":-0,"":[],"e":12345678901234567890}',
        b"",
    ],
}
_BASE_EVENT = {
    "arrived_at": utc("2024-03-01 12:10"),
    "collector": "_odd/collector *",
    "body": b"\x00\n\xff",
}
LOG_EVENTS = [
    *(
        _BASE_EVENT | {"headers": {"s.n": source}, "body": body}
        for source, bodies in _BODIES_BY_SOURCE.items()
        for body in bodies
    ),
    *(
        _BASE_EVENT | {"headers": {"s.n": "edge", "timestamp": timestamp}}
        for timestamp in [
            "1709294399999",
            "1709290799999",
            "0",
            "9999999999999",
            "17092943999990",
            "-1",
            "12\n",
        ]
    ),
    *(
        _BASE_EVENT | {"headers": {"s.n": name, "host": name}}
        for name in ["", "..", "~", "a=b,{c}%41", f"汉{EMOJI}"]
    ),
    _BASE_EVENT | {"headers": {"host": "h" * 300}},
    _BASE_EVENT
    | {
        "headers": {
            "s.n": "web",
            "x-forwarded-for": "UNKNOWN",
            "Proxy-Client-IP": "",
            "peer": "",
        }
    },
    _BASE_EVENT
    | {
        "headers": {
            "s.n": "web",
            "x-forwarded-for": None,
            "WL-Proxy-Client-IP": "255.1.2.3",
        }
    },
]

INJECT_LINES = [
    *({"line": f"{url}\tk=1"} for url in URLS),
    {
        "line": "http://odd.test/frames\tk=1\tk=2\t=empty\tbare\tParse_Class=x\tparse_class=links\ta=b=c"
    },
    {"line": "\tparse_class=links"},
    {"line": "http://odd.test/space #before-the-fragment"},
    *[{"line": "\N{BYTE ORDER MARK}marked"}] * 2,
]

_BASE_CRAWL_STATE = {
    "status": 1,
    "fetch_time": NOW_MS,
    "modified_time": 0,
    "fetch_interval": 1,
    "retries": 0,
    "score": 0.5,
}
CRAWL_DB = [
    *(_BASE_CRAWL_STATE | {"url": url} for url in URLS),
    _BASE_CRAWL_STATE
    | {
        "url": "http://odd.test/frames",
        "attrs": {"type": "news"},
        "selected_at": NOW_MS - 604_800_000,
    },
    _BASE_CRAWL_STATE
    | {
        "url": "http://odd.test/recent",
        "attrs": {"type": "news"},
        "selected_at": NOW_MS - 604_799_999,
    },
    _BASE_CRAWL_STATE | {"url": "http://odd.test/tied", "status": 2},
    _BASE_CRAWL_STATE
    | {
        "url": "http://odd.test/tied",
        "modified_time": 5,
        "metadata": {"a": "old", "b": "old", "c": None},
    },
]
FETCH_OUTCOMES = [
    *(
        _BASE_CRAWL_STATE
        | {"url": url, "segment": "", "status": 33 + i % 6, "retries": 2}
        for i, url in enumerate(URLS)
    ),
    _BASE_CRAWL_STATE
    | {
        "url": "http://odd.test/tied",
        "segment": "_a/b",
        "status": 33,
        "metadata": {"a": None, "b": "new"},
    },
    _BASE_CRAWL_STATE
    | {
        "url": "http://odd.test/ahead",
        "segment": "_a/b",
        "status": 38,
        "modified_time": NOW_MS + 1999,
    },
]
OUTLINKS = [
    {"segment": "", "src": source, "url": target, "fetch_interval": 7}
    for i, source in enumerate(URLS)
    for target in URLS[i - 2 : i + 1]
]

_MARKUP = f"""<?xml version="1.0"?><!DOCTYPE html><HTML lang=en><head><title> Odd &amp;\n <b>bold</b> </title>
<title>second</title><base href="/first/"><base href="../dir/page;sid=1?x=y"><base target=_top>
<meta name=DESCRIPTION content="a > b &lt; c"><meta name=description><meta content=orphan>
<meta http-equiv=Refresh content="7; URL=next?a=1"><meta http-equiv=refresh content="soon">
<style>p {{ content: "<a href='/styled'>x</a>" }}</style></head>
<body><meta name=robots content=none><h1> One {EMOJI}<i>two</i>\x01 thr\x02ee&#13;x </h1><h1>again
<div class=story>a<!-- <a href=/hidden>x</a> -->b&nbsp;<p>c<div class=story>d</div><b>e</div></h1>
<a href=outer> <a href='inner?q=1'>in</a> </a><a href=/blank> </a><a href=/empty></a><a href="/closed"/>
<a href>self</a><a href=" //Other.test "><img src=../../../i.png alt=">"></a><a href=";x#f">params</a>
<a href=/stray></u></a><span class=price>1</u>2</span>
<a href=dup>first</a><a href=./dup>second</a><a rel=NOFOLLOW href=/no>x</a><a href="mailto:a@b">m</a>
<form action=/get><input></form><form method=Post action=/post>x</form><script src=s.js>if (a<b) "</p>"</script>
<div class=pager><a href="?page=2">2</a><a href="">0</a><a href="tel:1">t</a><span><a href=/deep>d</a></span></div>
<x:odd 1="2" a:b=c>1 < 2 &bogus; &#x41;</x:odd></body></html> after""".encode()
_GZIPPED_CONTENT = gzip.compress(b"<p>packed " + bytes(range(65, 91)) * 40, mtime=0)
_BASE_RESPONSE = {
    "segment": "odd",
    "url": "http://odd.test/a/b/c",
    "fetch_time": NOW_MS,
    "code": 200,
}


def _make_redirect_response(code: int, url: str, target: str) -> dict:
    return _BASE_RESPONSE | {
        "code": code,
        "url": url,
        "headers": {"location": ["/never"], "LOCATION": [target, "/nor"]},
    }


HTTP_RESPONSES = [
    _BASE_RESPONSE,
    _BASE_RESPONSE
    | {
        "content": b"",
        "headers": {
            "CONTENT-TYPE": None,
            "Content-Type": [],
            "content-type": ["a;charset=gbk"],
        },
    },
    _BASE_RESPONSE
    | {
        "content": b"\xff\xfe\xef\xbf\xbd a\r\n\xe4\xb8",
        "headers": {"last-modified": ["Xyz, 29 Feb 2024 09:05:00 GMT"]},
    },
    _BASE_RESPONSE
    | {
        "content": b"\x81\x8d\x80",
        "headers": {"Content-Type": ["a; Charset='ISO-8859-1'"]},
    },
    _BASE_RESPONSE
    | {
        "content": b"<!-- <meta http-equiv=content-type content='charset=gbk'> -->\xb0\xa1"
    },
    _BASE_RESPONSE
    | {
        "content": b"<META content='text/html; charset=EUC-KR' HTTP-EQUIV=Content-Type>\xb0\xa1"
    },
    *(
        _BASE_RESPONSE
        | {
            "content": content,
            "headers": {
                "content-encoding": ["gzip"],
                "Last-Modified": ["Fri, 30 Feb 2024 09:05:00 GMT"],
            },
        }
        for content in [
            _GZIPPED_CONTENT,
            _GZIPPED_CONTENT[:-6] + b"broken",
            _GZIPPED_CONTENT[:30],
            b"plain",
            gzip.compress(b"x" + b" " * 2**21 + b"y"),
        ]
    ),
    _BASE_RESPONSE
    | {
        "content": zlib.compress(b"wrapped"),
        "headers": {"Content-Encoding": ["deflate"]},
    },
    _BASE_RESPONSE
    | {
        "content": _MARKUP,
        "attrs": {"parse_class": "article", "web": None, "urlType": "list"},
    },
    _BASE_RESPONSE
    | {
        "url": "http://odd.test/frames",
        "content": b"<frame src=one><a href=a/b/c>later</a>",
    },
    _BASE_RESPONSE
    | {
        "url": "http://odd.test/one",
        "content": b"<iframe src=two></iframe><frame src=frames>",
    },
    _BASE_RESPONSE
    | {
        "url": "http://odd.test/two",
        "content": b"<a href=three>first</a><frame src=three><frame src=gone>",
    },
    _make_redirect_response(301, "http://a.co.test", "x/../y z"),
    _make_redirect_response(308, "http://a.co.test/old", "//www.A.co.test/"),
    _make_redirect_response(302, "http://a.co.test/x/y//", "/longer/z"),
    _make_redirect_response(302, "http://a.co.test/x/y/z?q", "../w?#"),
    _make_redirect_response(303, "http://www.a.co.test/x", "http://a.co.test./x/y"),
    _make_redirect_response(307, "http://a.co.test/", "http://b.co.test/x"),
    _make_redirect_response(307, "http://a.co.test/x", "mailto:a@b"),
    _make_redirect_response(304, "http://a.co.test/x", "/ignored"),
]

_BASE_LISTING = {"pid": "odd", "pubdate": utc("2024-02-20"), "state": "QB"}
LISTINGS = [
    {},
    {
        "pid": "",
        "businessname": "   ",
        "description": "",
        "category": [None, ""],
        "city": "",
        "state": "",
        "zip": "",
    },
    _BASE_LISTING | {"category": ["a", "b"]},
    _BASE_LISTING | {"category": ["a", "b"]},
    _BASE_LISTING | {"category": ["a,b"]},
    _BASE_LISTING | {"category": ["a,b", None]},
    _BASE_LISTING
    | {"category": ["a,b", None], "pubdate": utc("2024-02-20 00:00:00.000001")},
    _BASE_LISTING
    | {
        "pubdate": None,
        "state": "XL",
        "description": "replaced by an update with a lower number",
    },
    {
        "pid": "case",
        "businessname": f" of  ÉCOLE ßig a.b/c\\`d` <\"&'> {EMOJI}x\tAS",
        "zip": "1234567",
        "city": EMOJI,
    },
    {
        "pid": "mixed",
        "description": f"ＫＩＴ－７ win-10. c++ ..1,000.5,, a1.2b -x@y café À à{EMOJI}ｶ한글かな 研究生命起源",
    },
    {
        "pid": "units",
        "description": "3万元 12公里 三十个 1.个 5 个 两千千克 7.5平方米元 x9个",
    },
    {"pid": "long", "description": "研究生命起源" * 400 + "，" + "tail-7 研究 " * 300},
    {"pid": "phrase", "description": "龘龖 龗龘龘 龖", "category": ["研究"]},
]

IP_LINES = [
    {"line": "3355443200 3355443300 A B C D 77 0 5 1"},
    {"line": "3355443200 3355443205 A B  D 0077 1 0 01 extra"},
    {"line": "4294967295 5 UNKNOW UNKNOW UNKNOW Last 78 0 0 0"},
    {"line": "9999999999 9999999999 A B C D 79 0 0 0"},
    {"line": "1 2 A B C D 1 2 3 45678"},
    {"line": "1 2 A B C D 1 2 3 4\n"},
]

WORD_LISTS = [
    *(
        {"list_name": "main", "line": word}
        for word in ["研究", "研究生", "生命", "起源", " C++ ", "win", "三十", "个"]
    ),
    *({"list_name": "main", "line": word} for word in ["CAFÉ", "1,000.5,, a1", "à"]),
    *(
        {"list_name": "codes_odd/list", "line": line}
        for line in ["\tA", "", " ", "a\n"]
    ),
    {"list_name": "synonyms", "line": " 起源 ,, WIN,起源"},
    {"list_name": "url_prefixes", "line": "http://test/"},
    {"list_name": "url_suffixes", "line": EMOJI},
]

REPORT_FILTERS = [
    {"kind": "layer", "filter_name": "err", "entries": ";EDGE; core"},
    {"kind": "App", "filter_name": "normal"},
]

_BASE_CLAUSE = {
    "query_id": 9000,
    "and_group": 0,
    "negated": False,
    "field": "text",
    "op": "keyword",
}
SEARCH_CLAUSES = [
    *(
        _BASE_CLAUSE | {"query_id": 9001 + i, "lo": text}
        for i, text in enumerate(
            [
                "龘龖",
                "龖龘",
                "龘龘 龖",
                "龘龘龘",
                "研究 研究 龖龘",
                "研究 龖龘",
                "ＷＩＮ",
                "3万元",
                "，",
            ]
        )
    ),
    _BASE_CLAUSE
    | {"lo": "replaced by an update with a lower number xl nothing", "query_id": 8999},
    _BASE_CLAUSE | {"op": "range", "lo": "wim", "hi": "win", "hi_inclusive": True},
    _BASE_CLAUSE | {"op": "range", "and_group": 1, "field": "zip"},
    _BASE_CLAUSE
    | {"op": "range", "negated": True, "field": "zip", "lo": "", "hi": "9"},
    _BASE_CLAUSE | {"op": "fuzzy", "and_group": 2, "lo": "win"},
    _BASE_CLAUSE | {"op": "term", "and_group": 3},
]

ROWS_BY_TABLE = {
    "service_logs": SERVICE_LOGS,
    "log_events": LOG_EVENTS,
    "inject_lines": INJECT_LINES,
    "crawl_db": CRAWL_DB,
    "fetch_outcomes": FETCH_OUTCOMES,
    "outlinks": OUTLINKS,
    "http_responses": HTTP_RESPONSES,
    "listings": LISTINGS,
    "ip_lines": IP_LINES,
    "word_lists": WORD_LISTS,
    "report_filters": REPORT_FILTERS,
    "search_clauses": SEARCH_CLAUSES,
}
