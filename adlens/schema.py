"""The typed ad-log layout and the device-ID columns.

The raw log is positional: field i of a comma-separated line is column i
below.  Types follow the log format: 48 strings, 25 integers, 12 doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 columns of the typed ad log, in field order, with their types.
# Spellings such as "adppprice", "uuidunknow" and "networkmannername" belong to
# the log format; "long" is the longitude.
AD_LOG_LAYOUT: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"), ("uuid", "string"),
    ("device", "string"), ("client", "int"), ("osversion", "string"), ("density", "string"),
    ("pw", "int"), ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"), ("isbid", "int"),
    ("bidprice", "double"), ("winprice", "double"), ("iswin", "int"), ("cur", "string"),
    ("rate", "double"), ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"), ("ah", "int"),
    ("imeimd5", "string"), ("macmd5", "string"), ("idfamd5", "string"),
    ("openudidmd5", "string"), ("androididmd5", "string"), ("imeisha1", "string"),
    ("macsha1", "string"), ("idfasha1", "string"), ("openudidsha1", "string"),
    ("androididsha1", "string"), ("uuidunknow", "string"), ("userid", "string"),
    ("iptype", "int"), ("initbidprice", "double"), ("adpayment", "double"),
    ("agentrate", "double"), ("lomarkrate", "double"), ("adxrate", "double"),
    ("title", "string"), ("keywords", "string"), ("tagid", "string"),
    ("callbackdate", "string"), ("channelid", "string"), ("mediatype", "int"),
]

AD_LOG_COLUMNS: list[str] = [name for name, _ in AD_LOG_LAYOUT]
N_FIELDS = len(AD_LOG_LAYOUT)  # 85: a raw line needs at least this many fields

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for name, kind in AD_LOG_LAYOUT]
)

NUMERIC_COLUMNS: list[tuple[str, str]] = [
    (name, kind) for name, kind in AD_LOG_LAYOUT if kind != "string"
]

# Device-ID columns in priority order with the prefix each ID carries:
# raw forms, then MD5 forms, then SHA-1 forms; within each form
# imei, idfa, mac, androidid, openudid.  The first filled one keys an event.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM:"), ("idfa", "DF:"), ("mac", "MC:"), ("androidid", "AD:"), ("openudid", "OD:"),
    ("imeimd5", "IMM:"), ("idfamd5", "DFM:"), ("macmd5", "MCM:"), ("androididmd5", "ADM:"),
    ("openudidmd5", "ODM:"),
    ("imeisha1", "IMS:"), ("idfasha1", "DFS:"), ("macsha1", "MCS:"), ("androididsha1", "ADS:"),
    ("openudidsha1", "ODS:"),
]

ID_COLUMN_NAMES: list[str] = [name for name, _ in ID_COLUMNS]

# Raw input line of the log and the other source tables.
RAW_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])
