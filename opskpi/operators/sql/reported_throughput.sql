SELECT site, week, throughput AS reported_throughput FROM throughput_summary WHERE site = 'Brenmoor' AND week >= '2024-W01'
