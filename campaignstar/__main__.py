from campaignstar.cli import main

main()
