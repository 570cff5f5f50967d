"""Schema of the ad log and the fixed vocabularies that reports and tags rely on.

Everything here is data: the 85 log columns, the nine funnel measures, the device-id
priority used to identify users and the labels of the dimension reports. Operators
read these tables instead of repeating them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 columns of one ad-log event, in the order of the raw comma-separated line.
AD_LOG_DDL = """
sessionid string, advertisersid int, adorderid int, adcreativeid int,
adplatformproviderid int, sdkversion string, adplatformkey string, putinmodeltype int,
requestmode int, adprice double, adppprice double, requestdate string, ip string,
appid string, appname string, uuid string, device string, client int, osversion string,
density string, pw int, ph int, longer string, lat string, provincename string,
cityname string, ispid int, ispname string, networkmannerid int, networkmannername string,
iseffective int, isbilling int, adspacetype int, adspacetypename string, devicetype int,
processnode int, apptype int, district string, paymode int, isbid int, bidprice double,
winprice double, iswin int, cur string, rate double, cnywinprice double, imei string,
mac string, idfa string, openudid string, androidid string, rtbprovince string,
rtbcity string, rtbdistrict string, rtbstreet string, storeurl string, realip string,
isqualityapp int, bidfloor double, aw int, ah int, imeimd5 string, macmd5 string,
idfamd5 string, openudidmd5 string, androididmd5 string, imeisha1 string, macsha1 string,
idfasha1 string, openudidsha1 string, androididsha1 string, uuidunknow string,
userid string, iptype int, initbidprice double, adpayment double, agentrate double,
lomarkrate double, adxrate double, title string, keywords string, tagid string,
callbackdate string, channelid string, mediatype int
"""

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "double": T.DoubleType(), "binary": T.BinaryType(), "boolean": T.BooleanType()}


def struct_of(ddl: str) -> T.StructType:
    """A schema from ``name type, ...`` text with simple types, built without a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.lower()], True))
    return T.StructType(fields)


AD_LOG_SCHEMA: T.StructType = struct_of(AD_LOG_DDL)
AD_LOG_FIELD_COUNT = len(AD_LOG_SCHEMA.fields)

STRING_COLUMNS = [f.name for f in AD_LOG_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
INT_COLUMNS = [f.name for f in AD_LOG_SCHEMA.fields if isinstance(f.dataType, T.IntegerType)]
DOUBLE_COLUMNS = [f.name for f in AD_LOG_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
NUMERIC_COLUMNS = [f.name for f in AD_LOG_SCHEMA.fields if not isinstance(f.dataType, T.StringType)]

# Device identifiers in the order that picks a user's id, each with the prefix written
# before it ("IM: 123"): raw ids first, then MD5 hashes, then SHA-1 hashes.
USER_ID_PRIORITY = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OP"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMD"), ("macmd5", "MMD"), ("openudidmd5", "OPD"), ("androididmd5", "ADD"),
    ("idfamd5", "IDF"),
    ("imeisha1", "IMS"), ("macsha1", "MAS"), ("openudidsha1", "OPS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]
USER_ID_SEPARATOR = ": "

# Names of the nine funnel measures, in report order (spellings are part of the output).
MEASURE_NAMES = [
    "originalNumber", "effectiveNumber", "AdNumber", "haveNumber", "sucessNumber",
    "showNumber", "clickNumber", "winprice", "adpay",
]
COUNT_MEASURES = MEASURE_NAMES[:7]
MONEY_MEASURES = MEASURE_NAMES[7:]

# Report labels of raw codes: device type and operating system (trailing spaces are
# part of the labels).
DEVICE_TYPE_LABELS = {1: "手机 ", 2: "平板"}
DEVICE_TYPE_OTHER = "其它"
OS_REPORT_LABELS = {1: "android ", 2: "ios"}
OS_REPORT_OTHER = "wp"

# Placeholder app name that media reports replace from the dictionary, and the name
# shown when the dictionary has no entry.
APP_NAME_PLACEHOLDER = "其他"
APP_NAME_MISSING = "暂无"

# Tag texts of the operating-system and network generators.
OS_TAGS = {1: "1 Android D00010001", 2: "2 IOS D00010002", 3: "3 WinPhone D00010003"}
OS_TAG_OTHER = "_ 其 他 D00010004"
NETWORK_TAGS = {"Wifi": "WIFI D00020001", "4G": "4G D00020002", "3G": "3G D00020003",
                "2G": "2G D00020004"}
NETWORK_TAG_OTHER = "_   D00020005"

# Country bounding box that a position must fall in to be placed in a geohash cell.
LON_RANGE = (73.0, 135.0)
LAT_RANGE = (3.0, 54.0)
GEOHASH_PRECISION = 8

# Keyword tags keep tokens of 3 to 8 UTF-16 code units.
KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8

PROFILE_STORE_DDL = "user_id string, day string, tags string"
AREA_CACHE_DDL = "geohash string, areas string"
APP_NAMES_DDL = "appid string, appname string"
PERSON_PROFILES_DDL = "person_id string, day string, merged_ids bigint, tags string"
