"""Table operators: staging, upsert, history, marts, currency conversion, keys, graphs, joins."""
