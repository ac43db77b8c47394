"""Fourteen synthetic rows covering business-rule edge cases, with hand-computed reports."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from tests.support import table
from tillbook.schema import TEXT_COLUMNS, TEXT_SCHEMA

EDGE_CASE_CSV = f"""\
id,{",".join(TEXT_COLUMNS)}
1,2024-03-01T03:30:00Z,till-1,B1," Skin Care ",Aura,Serum,100,2,200,,00123.0,Asha Rao,5550001
2,2024-03-01T13:29:59Z,till-1,B2,skincare,Aura,Toner,49.99,1,50,,000,asha2 R.," 5550001 "
3,2024-03-01T13:30:00Z,till-1,B2,SKIN,Aura,Toner,50,4,200,,10.00,Asha,
4,2024-03-02T00:29:59Z,till-1,B3,skin makeup,Belle,Palette,1000,1,1000,,A01,Mr. Dev,5550002
5,2024-03-02T00:30:00Z,till-1,B4,Cosmetics,Belle,Liner,250,4,1000,,,123,5550003
6,2024-03-02T03:29:59Z,till-1,B5,crochet bag,Knot,Tote,12000,1,12000,,6,,
7,2024-03-02T03:30:00Z,till-1,B5,snack food,Fizz,Cola,0,1,0,,7,,
8,junk,till-1,B6,skin,Aura,Mask,-10,1,-10,,8,Unknown,
9,2024-03-02T06:30:00Z,till-1,B10,lifestyle,Mode,Scarf,75,two,,,9,,
10,2024-03-02T18:30:00Z,till-1,,makeup,Belle,Gloss,20,1,20,,10,Nan,5550004
11,2024-03-01T03:30:00Z,Till-1,B7,skin,Aura,Serum,100,1,100,,11,,
12,2024-03-01T03:30:00Z,till-1,B8,skin,Aura,Serum,"1,200",1,1200,,12,,
13,2024-03-01T03:30:00Z,till-1,B9,skin,,Serum,100,1,100,,13,,
14,2024-03-01T03:30:00Z,till-1,B1,make up,Belle,Gloss,20,1,20,S14,14,,
"""

_BRANDS = {
    "Bags": "Knot",
    "Beverages": "Fizz",
    "Cosmetics": "Belle",
    "Skincare": "Aura",
    "Style Studio": "Mode",
}
_CATEGORY_BANDS = [
    ("Bags", "[12000, 12050)", 12000, 1, "[12000, 12050)"),
    ("Beverages", "[0, 50)", 0, 1, "[0, 50)"),
    ("Cosmetics", "[0, 50)", 20, 1, "[250, 300)"),
    ("Cosmetics", "[250, 300)", 1000, 4, "[250, 300)"),
    ("Cosmetics", "[1000, 1050)", 1000, 1, "[250, 300)"),
    ("Skincare", "[0, 50)", 50, 1, "[50, 100)"),
    ("Skincare", "[50, 100)", 200, 4, "[50, 100)"),
    ("Skincare", "[100, 150)", 200, 2, "[50, 100)"),
    ("Style Studio", "[50, 100)", 0, 0, "[50, 100)"),
]
_CATEGORY_DAY_NIGHT = [
    ("Beverages", "[0, 50)", 0, 0, 1, 0, 0, "[0, 50)"),
    ("Cosmetics", "[0, 50)", 0, 20, 0, 1, 20, "[1000, 1050)"),
    ("Cosmetics", "[1000, 1050)", 0, 1000, 0, 1, 1000, "[1000, 1050)"),
    ("Skincare", "[0, 50)", 50, 0, 1, 0, 50, "[50, 100)"),
    ("Skincare", "[50, 100)", 0, 200, 0, 4, 200, "[50, 100)"),
    ("Skincare", "[100, 150)", 200, 0, 2, 0, 200, "[50, 100)"),
    ("Style Studio", "[50, 100)", 0, 0, 0, 0, 0, "[50, 100)"),
]


def _add_brand(report: list[tuple]) -> list[tuple]:
    return [(category, _BRANDS[category], *rest) for category, *rest in report]


# Reports are listed in manifest order, with rows in their expected output order.
EDGE_CASE_REPORTS = {
    "Product_PriceRange": [
        ("Bags", "Knot", "Tote", "[12000, 12000)", 12000, 1),
        ("Beverages", "Fizz", "Cola", "[0, 0)", 0, 1),
        ("Cosmetics", "Belle", "Gloss", "[0, 50)", 20, 1),
        ("Cosmetics", "Belle", "Liner", "[250, 250)", 1000, 4),
        ("Cosmetics", "Belle", "Palette", "[1000, 1000)", 1000, 1),
        ("Skincare", "Aura", "Mask", "[-50, 0)", -10, 1),
        ("Skincare", "Aura", "Serum", "[100, 100)", 200, 2),
        ("Skincare", "Aura", "Toner", "[0, 50)", 250, 5),
        ("Style Studio", "Mode", "Scarf", "[50, 100)", 0, 0),
    ],
    "Category_PriceRange": _CATEGORY_BANDS,
    "Brand_PriceRange": _add_brand(_CATEGORY_BANDS),
    "Cat_DayNight_PriceRange": _CATEGORY_DAY_NIGHT,
    "Brand_DayNight_PriceRange": _add_brand(_CATEGORY_DAY_NIGHT),
    "Top5_Skincare_Value": [
        ("Skincare", "asha - 5550001", 250),
        ("Skincare", "asha", 200),
    ],
    "Top5_Skincare_Volume": [
        ("Skincare", "asha", 4),
        ("Skincare", "asha - 5550001", 3),
    ],
    "Top5_Cosmetics_Value": [
        ("Cosmetics", "5550003", 1000),
        ("Cosmetics", "mr - 5550002", 1000),
        ("Cosmetics", "5550004", 20),
    ],
    "Top5_Cosmetics_Volume": [
        ("Cosmetics", "5550003", 4),
        ("Cosmetics", "5550004", 1),
        ("Cosmetics", "mr - 5550002", 1),
    ],
    "Time_Analysis_Summary": [("07PM-06AM", 1, 1000, 1000), ("09AM-07PM", 3, 450, 150)],
    "Time_Analysis_Bill_Level": [
        ("B1", "2024-03-01 09:00:00", 200, "09AM-07PM"),
        ("B10", "2024-03-02 12:00:00", 0, "09AM-07PM"),
        ("B2", "2024-03-01 18:59:59", 250, "09AM-07PM"),
        ("B3", "2024-03-02 05:59:59", 1000, "07PM-06AM"),
    ],
    "Cosmetics_PriceBands": [
        ("Cosmetics", "[0, 100)", 20, 1, "[200, 300)"),
        ("Cosmetics", "[200, 300)", 1000, 4, "[200, 300)"),
        ("Cosmetics", "[1000, 1100)", 1000, 1, "[200, 300)"),
        ("Skincare", "[0, 100)", 250, 5, "[0, 100)"),
        ("Skincare", "[100, 200)", 200, 2, "[0, 100)"),
    ],
}


def make_edge_case_sheet(spark: SparkSession) -> DataFrame:
    return table(
        spark, f"id string, {TEXT_SCHEMA}", csv.DictReader(io.StringIO(EDGE_CASE_CSV))
    )
