"""Tables maintained incrementally by Structured Streaming as sale lines and edits arrive.

Sales can arrive weeks late and none may be dropped, so these jobs do not use watermarks. The final
tables are independent of arrival order, micro-batch boundaries and restarts.
"""
