"""Strict parsing of day-first dates and decimal values, and text normalisation."""

import datetime as dt
import math
import unicodedata

import pytest

from obsflow.functions import clean_name, day_first_date, normalize_periodicity, parse_value, standard_name
from obsflow.functions.json_records import decode_body

DATES = [
    ("27/05/2016", dt.date(2016, 5, 27)),
    ("29/02/2020", dt.date(2020, 2, 29)),
    ("29/02/2021", None),
    ("31/04/2020", None),
    ("2020-02-01", None),
    ("01/02/2020 10:00", None),
    ("28/10/2019 00:00:00", None),
    ("1/2/2020", None),
    (" 01/02/2020", None),
    ("01/02/2020 ", None),
    ("01/02/2020\n", None),
    ("01/02/20", None),
    ("", None),
    (None, None),
]

VALUES = [
    ("0.052531", 0.052531),
    ("5.253100e-02", 0.052531),
    ("  0.76", 0.76),
    ("1.5 ", 1.5),
    ("-0.5", -0.5),
    ("+2", 2.0),
    ("5245", 5245.0),
    (".5", 0.5),
    ("1e-3", 0.001),
    ("NaN", math.nan),
    ("Infinity", math.inf),
    ("-Infinity", -math.inf),
    ("0,052531", None),
    ("-", None),
    ("", None),
    ("abc", None),
    ("1.5d", None),
    *[(t, math.inf) for t in ("inf", "Inf", "+INF", " infinity ", "+Infinity", "INFINITY")],
    *[(t, -math.inf) for t in ("-inf", "-Inf", "-INFINITY")],
    *[(t, math.nan) for t in ("nan", "NAN", " nAn ", "+NaN", "-NaN")],
    *[(t, None) for t in ("+nan", "-NAN", "infinit", "in f", "nano")],
    ("0x10", None),
    ("ERRO: valor indisponível", None),
    (None, None),
]


def test_day_first_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(day_first_date("t")).collect()]
    assert got == [d for _, d in DATES]


def test_values(spark):
    df = spark.createDataFrame([(t,) for t, _ in VALUES], "t string")
    got = [r[0] for r in df.select(parse_value("t")).collect()]
    for (text, want), value in zip(VALUES, got):
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


def test_periodicity_and_names(spark):
    rows = [("D",), (" d",), ("M ",), ("Diária",), ("diaria",), ("Mensal",), ("m",), ("Semanal",), (None,)]
    df = spark.createDataFrame(rows, "p string")
    assert [r[0] for r in df.select(normalize_periodicity("p")).collect()] == [
        "D", "D", "M", "D", "D", "M", "M", None, None,
    ]
    decomposed = unicodedata.normalize("NFD", "\u00cdndice  de pre\u00e7os ")
    names = spark.createDataFrame([(decomposed,), ("  a \t b  ",)], "n string")
    assert [r[0] for r in names.select(clean_name("n")).collect()] == ["Índice de preços", "a b"]


@pytest.mark.parametrize(
    "header,name",
    [
        (" Código da Série ", "codigo_da_serie"),
        ("Valor (%)", "valor"),
        ("Arquivo  Origem", "arquivo_origem"),
        ("Carregado Em", "carregado_em"),
        ("Valor Médio (%)", "valor_medio"),
        (" Data ", "data"),
    ],
)
def test_standard_name(header, name):
    assert standard_name(header) == name


def test_decode_body_keeps_number_text():
    body = ' [{"data": "02/01/2025", "valor": 5.253100e-02}, {"data": "03/01/2025", "valor": -0}, {"valor": null}] '
    assert decode_body(body) == [
        {"data": "02/01/2025", "valor": "5.253100e-02"},
        {"data": "03/01/2025", "valor": "-0"},
        {"data": None, "valor": None},
    ]


@pytest.mark.parametrize(
    "body",
    [
        '{"error": "x"}',
        "[1, 2]",
        '[{"data": "01/01/2025"}, 3]',
        '[{"data": "01/01/2025", "valor": "1"},',
        '[{"data": "01/01/2025"}] trailing',
        "<html><body>500</body></html>",
        '[{"valor": NAN}]',
        "",
        None,
    ],
)
def test_decode_body_rejects(body):
    assert decode_body(body) is None


def test_decode_body_takes_bare_constants_as_numbers():
    body = '[{"valor": NaN}, {"valor": -Infinity, "data": Infinity}]'
    assert decode_body(body) == [{"data": None, "valor": "NaN"}, {"data": "Infinity", "valor": "-Infinity"}]


def test_decode_body_empty_array():
    assert decode_body(" [] ") == []
