"""Jobs that write to the new system: the two migrations, their individual loads, login provisioning and repairs.

Each entry point takes a session, a ``source`` directory and a ``target`` directory, publishes its tables
together and returns them as read back from the target. Without a target it does a dry run in a scratch directory.
"""
