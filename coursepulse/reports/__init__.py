"""Reports on departments, courses, grades and activity, written as DataFrame transformations.

They accept raw or cleaned logs. Unless a report states otherwise, sums and means include duplicate
log rows, and strings are compared exactly. ``queries`` runs each report on a data directory.

Most reports are lazy. Those that reuse an intermediate result eagerly materialize it to a scratch
table.
"""
