"""CSV dialect shared by every CSV reader and writer of the library."""

# Write CSV values exactly: quote fields holding the separator, quotes or line
# breaks, double embedded quotes, and keep leading and trailing spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Reading back: a bare empty field is null, a quoted empty field ("") is ''.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}
