"""DataFrame-to-DataFrame operators: tags, aggregates, segments, sketches and recommenders.

Operators never create or stop a session and never read paths; jobs in
``tagloom.plans`` wire sources to them.
"""
