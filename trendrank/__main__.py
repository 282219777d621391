from trendrank.cli import main

main()
