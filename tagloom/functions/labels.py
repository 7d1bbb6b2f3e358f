"""Default codes, band edges and labels of the profile tags.

Every tag is built from these tables, so a deployment can pass its own labels
or thresholds to the builders instead of editing code.  The values below are
the shop's published tag vocabulary and must stay exactly as written.
"""

from __future__ import annotations

# Gender codes of the account table and their labels; anything else is unknown.
GENDER_CODES = {"1": "男", "2": "女"}
GENDER_OTHER = "未知"

# Occupation codes: student, civil servant, soldier, police, teacher, office worker.
JOB_CODES = {"1": "学生", "2": "公务员", "3": "军人", "4": "警察", "5": "教师", "6": "白领"}
JOB_OTHER = "其他"

# Marital status codes: single, married, divorced.
MARRIAGE_CODES = {"1": "未婚", "2": "已婚", "3": "离异"}
MARRIAGE_OTHER = "其他"

# Nationality codes: mainland China, Hong Kong, Macao, Taiwan, other.
NATIONALITY_CODES = {"1": "中国大陆", "2": "中国香港", "3": "中国澳门", "4": "中国台湾", "5": "其他"}
NATIONALITY_OTHER = "未知"

# Political status codes: general public, party member, unaffiliated.
POLITICAL_CODES = {"1": "群众", "2": "党员", "3": "无党派人士"}
POLITICAL_OTHER = "未知"

# Birth decades: first year of the decade and its label, 1950s to 2020s.
AGE_GROUPS = [
    (1950, "50后"),
    (1960, "60后"),
    (1970, "70后"),
    (1980, "80后"),
    (1990, "90后"),
    (2000, "00后"),
    (2010, "10后"),
    (2020, "20后"),
]

# Star signs: (month, first day, sign); a sign runs to the day before the next start.
ZODIAC_STARTS = [
    (1, 21, "水瓶座"),
    (2, 20, "双鱼座"),
    (3, 21, "白羊座"),
    (4, 21, "金牛座"),
    (5, 22, "双子座"),
    (6, 22, "巨蟹座"),
    (7, 23, "狮子座"),
    (8, 24, "处女座"),
    (9, 24, "天秤座"),
    (10, 24, "天蝎座"),
    (11, 23, "射手座"),
    (12, 22, "摩羯座"),
]

# Hour of the last login, as (last hour of the band, label).
LOGIN_DAYPARTS = [(7, "0-7点"), (12, "8-12点"), (17, "13-17点"), (21, "18-21点"), (23, "22-24点")]

# Days since the last login, as (exclusive upper bound, label); 30 days or more is no label.
LOGIN_RECENCY = [(1, "1天内"), (7, "7天内"), (14, "14天内"), (30, "30天内")]

# Average order amount bands: (inclusive upper bound, label); the floor is 0.
AVG_AMOUNT_BANDS = [(999, "单价：0-999"), (2999, "单价：1000-2999"), (4999, "单价：3000-4999"), (9999, "单价：5000-9999")]
AVG_AMOUNT_OTHER = "单价：10000-"

# Largest order amount bands, same edges with the "highest" prefix.
MAX_AMOUNT_BANDS = [(999, "最高：0-999"), (2999, "最高：1000-2999"), (4999, "最高：3000-4999"), (9999, "最高：5000-9999")]
MAX_AMOUNT_OTHER = "最高：10000-"

# Days since the latest finished order: (inclusive upper bound, label).
CONSUMPTION_CYCLES = [
    (7, "近7天"),
    (14, "近2周"),
    (30, "近1月"),
    (60, "近2月"),
    (90, "近3月"),
    (120, "近4月"),
    (150, "近5月"),
]
CONSUMPTION_CYCLE_OTHER = "近半年"

# Page types of the web log: first rule that matches the URL wins.
# Each rule is a list of alternatives; an alternative is a list of substrings that must all occur.
PAGE_TYPES = [
    ("首页", [["index"]]),
    ("登录页", [["toMemberLogin"], ["Login", "member"]]),
    ("分类页", [["itemList"]]),
    ("商品页", [["product"]]),
    ("我的订单页", [["orderList"], ["myorder"]]),
]

# Browse frequency: hits per day between first and last visit day, (inclusive upper bound, label).
BROWSE_FREQUENCY = [(7, "很少"), (14, "偶尔")]
BROWSE_FREQUENCY_OTHER = "经常"

# Browse duration: average minutes per hit in a day, (inclusive upper bound, label).
BROWSE_DURATION = [(1, "1分钟内"), (5, "1-5分钟")]
BROWSE_DURATION_OTHER = "5分钟以上"

# Login page use: hits per day of use span, (inclusive upper bound, label).
LOGIN_FREQUENCY = [(0.2, "较少"), (0.5, "一般"), (1, "经常")]
LOGIN_FREQUENCY_OTHER = "牛"
LOGIN_PAGE_SUFFIX = "login.html"

# RFM scores.  Recency: (inclusive upper bound in days, score); 16 days or more scores 1.
RECENCY_SCORES = [(3, 5), (6, 4), (9, 3), (15, 2)]
RECENCY_SCORE_OTHER = 1
# Frequency: (inclusive lower bound in orders, score); zero orders has no score.
FREQUENCY_SCORES = [(200, 5), (150, 4), (100, 3), (50, 2), (1, 1)]
# Monetary: (inclusive lower bound, score); anything lower scores 1.
MONETARY_SCORES = [(200000, 5), (100000, 4), (50000, 3), (10000, 2)]
MONETARY_SCORE_OTHER = 1

# Spending-power tiers from the richest cluster to the poorest: very high ... very low.
SPENDING_TIERS = ["超高", "高", "中上", "中", "中下", "低", "很低"]

# Segment presets.
MALE = "男"
FEMALE = "女"
EIGHTIES = "80后"
LEO = "狮子座"
HIGH_SPEND_BAND = "最高：5000-9999"
OFTEN = "经常"
