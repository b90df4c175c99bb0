"""Jobs that look at the data before, during and after a migration and change none of its tables.

An entry point takes a session and a ``source`` folder. Those that read the new system also take a
``target`` folder, to look at its newest release instead of the snapshot in the source folder.
"""
