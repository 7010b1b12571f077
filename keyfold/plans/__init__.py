"""Jobs: complete reads-operators-writes plans over a folder of trip tables.

Each job takes the session and the folder holding the tables (plus its own parameters)
and returns a DataFrame.  Jobs that can be stated in SQL keep that statement beside
them as a module constant; it reads the same tables as views named after them.
"""
