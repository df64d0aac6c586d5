"""storefeed: Spark jobs that turn app-store listing feeds into typed tables.

``functions`` holds column transforms, ``operators`` DataFrame transforms,
``sources`` readers of files, tables and topics, ``tables`` the target-table
contract and safe writes, ``plans`` the batch jobs and command line, and
``streaming`` the Structured Streaming jobs.
"""
