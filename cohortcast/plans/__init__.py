"""End-to-end jobs: each takes a session and the folder of input tables and returns a DataFrame.

Jobs that publish results write them under :func:`cohortcast.session.output_dir`, replacing the
previous run's files, and return a DataFrame over what they wrote.
"""
